import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from featureyard.llm import jobs
from featureyard.llm.byte_pairs import BytePairEncoder
from featureyard.llm.pre_tokens import tiktoken_splitter
from featureyard.llm.tokens import decode, encode_documents
from featureyard.sources.vocabulary import SPLIT_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    very_long_text,
)
from tests.support import collect_column, read_arrow, rows

RANK_FILE = Path(os.environ["TOKENIZER_DIR"]) / jobs.RANK_FILE
FRAGMENTS = [
    *"' ' s re ll ve t a the é 語 🙂 7 42 ! ...".split(),
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "e" * 30,
]


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairEncoder.load(str(RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(bytes.split, RANK_FILE.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_job_matches_tiktoken_and_round_trips(spark, medium_dir, expected_ids):
    expected = []
    for row in read_arrow(medium_dir, "documents").to_pylist():
        token_ids = np.array(expected_ids(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert rows(jobs.encode_and_decode(spark, medium_dir)) == sorted(expected)


@settings(deadline=None, database=None)
@given(
    st.text()
    | st.text("aehrst", min_size=49, max_size=300)
    | st.lists(st.sampled_from(FRAGMENTS)).map("".join)
)
def test_bpe_merges_match_tiktoken_for_short_and_long_pre_tokens(
    vocabulary, expected_ids, text
):
    (pattern,) = tiktoken_splitter().patterns(pa.array([text]))
    token_ids = vocabulary.encode(
        pa.array([pattern.findall(text)], pa.list_(pa.string()))
    )
    assert vocabulary.decode(token_ids).to_pylist() == [
        text.encode()
    ] and token_ids.to_pylist() == [expected_ids(text)]


def test_all_code_points_and_very_long_text_match_tiktoken(
    spark, tmp_path, expected_ids
):
    samples = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    texts = [
        very_long_text(),
        "a\u0558's",
        *[
            "".join(samples[start : start + 6000])
            for start in range(0, len(samples), 6000)
        ],
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        hashlib.sha256(np.array(expected_ids(text), "<u4")).hexdigest()
        for text in texts
    ]
    assert (
        collect_column(jobs.encode_and_decode(spark, str(tmp_path)), "ids_sha256")
        == expected
    )


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(4, 4), (11, 7), (40, 25)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 80))) for _ in range(300)]
    encoded_df = encode_documents(
        create_documents_df(spark, texts), vocabulary, chunk_chars, overlap
    )
    assert collect_column(encoded_df, "ids") == list(map(expected_ids, texts))


def test_handles_edge_case_rows(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>"]
    docs_df = table(spark, [*enumerate(texts), *enumerate(texts), (None, "no id")])
    encoded_df = encode_documents(docs_df, vocabulary, chunk_chars=4096).withColumn(
        "raw", decode("ids", vocabulary)
    )
    assert rows(encoded_df) == [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert encode_documents(create_documents_df(spark, []), vocabulary).isEmpty()


def test_decode_returns_raw_bytes_or_null(spark, vocabulary, expected_ids):
    partial_char_ids = expected_ids("ꙮ")[:1]
    token_ids_df = table(
        spark,
        enumerate([partial_char_ids, [], None, [None], [-1], [10**6]]),
        "no int, ids array<int>",
    )
    assert collect_column(
        token_ids_df.withColumn("raw", decode("ids", vocabulary)), "raw"
    ) == [b"\xea", b"", None, None, None, None]
