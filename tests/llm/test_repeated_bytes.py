import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureyard.llm import jobs, repeated_bytes
from featureyard.llm.prefix_free import PrefixFreeParse, get_bytes_and_offsets
from featureyard.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_documents_df,
    generate_text,
    table,
    very_long_text,
)
from tests.support import read_arrow, rows


def brute_force_deduplicate_bytes(docs, min_length):
    seen = set()
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if data[pos : pos + min_length] in seen:
                removed_mask[pos : pos + min_length] = b"\1" * min_length
            seen.add(data[pos : pos + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        yield doc_id, len(data), sum(removed_mask), spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_equals_brute_force(spark, texts, min_length, **tuning_options):
    actual = rows(
        remove_repeated_bytes(
            create_documents_df(spark, texts), min_length, **tuning_options
        )
    )
    assert actual == list(brute_force_deduplicate_bytes(enumerate(texts), min_length))


def generate_repetitive_texts():
    base = generate_text(0, 150)
    passage = generate_text(1, 30)
    texts = [
        *[mutate_text(base, seed, seed % 4) for seed in range(60)],
        *[
            f"{generate_text(seed, seed % 20)} {passage} {generate_text(-seed, 15)} {passage[: 40 + seed]}"
            for seed in range(10, 90)
        ],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "語" * 34,
        "誤" + "語" * 33 + "誤",
        base[:99],
        base[:100],
        base[50:151],
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=90), min_size=1, max_size=6),
    st.sampled_from([4, 5, 9, 16, 33]),
)
def test_suffix_array_matches_sorted_suffixes(texts, min_length):
    data, offsets = get_bytes_and_offsets(pa.array(texts * 2))
    suffixes = [
        (bytes(data[pos:end]), pos)
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - min_length + 1)
    ]
    assert PrefixFreeParse(data, offsets, min_length).suffix_array().tolist() == [
        pos for _, pos in sorted(suffixes)
    ]


def test_phrase_length_is_bounded_and_long_suffixes_are_prefix_free():
    parse = PrefixFreeParse(
        *get_bytes_and_offsets(
            pa.array([generate_text(0, 500, "ab"), "ab" * 200, generate_text(1, 500)])
        ),
        100,
    )
    phrases = {
        bytes(parse.data[start:end])
        for start, end, n in zip(parse.starts, parse.ends, parse.n_suffixes)
        if n
    }
    suffixes = sorted(
        {
            phrase[pos:]
            for phrase in phrases
            for pos in range(len(phrase) - parse.trigger_bytes)
        }
    )
    assert not any(
        current.startswith(previous)
        for previous, current in zip(suffixes, suffixes[1:])
    )
    assert np.max(parse.ends - parse.starts) <= 100


def test_job_matches_brute_force(spark, medium_dir):
    docs = read_arrow(medium_dir, "documents").to_pydict()
    assert rows(jobs.cut_repeated_bytes(spark, medium_dir)) == [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in brute_force_deduplicate_bytes(
            zip(docs["doc_id"], docs["text"]), 100
        )
    ]


@pytest.mark.parametrize(
    "costs", [dict(buckets=4), dict(phrases_per_sort=40, buckets=8, fan_out=2)]
)
def test_handles_duplicates_shared_passages_and_edge_cases(spark, costs):
    assert_equals_brute_force(spark, generate_repetitive_texts(), 100, **costs)


def test_handles_random_texts_over_binary_alphabet(spark):
    rng = random.Random(1)
    assert_equals_brute_force(
        spark, ["".join(rng.choices("ab", k=rng.randint(0, 80))) for _ in range(80)], 13
    )


def test_trigger_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "_KEY_BITS", 1)
    assert_equals_brute_force(spark, generate_repetitive_texts(), 100)


def test_handles_very_long_text(spark):
    text = very_long_text()
    assert_equals_brute_force(
        spark, [text[262_000:263_000], text + text[524_000:525_000], text[-150:]], 100
    )


def test_extracts_overlapping_excerpts_in_bounded_memory():
    text = generate_text(0, 10_000)
    spans = [{"start": pos, "end": pos + 1} for pos in range(len(text) - 99)]
    columns = pa.array([text]), pa.array([spans])
    tracemalloc.start()
    try:
        excerpts = repeated_bytes._extract_excerpts(100, *columns).flatten()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 << 20
    assert excerpts.field("excerpt").to_pylist() == [
        text[pos : pos + 100].encode() for pos in range(len(spans))
    ]
    full_parse = PrefixFreeParse(*get_bytes_and_offsets(excerpts.field("excerpt")), 100)
    assert np.array_equal(
        excerpts.field("trigger"),
        full_parse.trigger_hashes(np.flatnonzero(full_parse.n_suffixes)),
    )


def test_matches_respect_document_boundaries_and_ids_are_deduplicated(spark):
    docs_df = table(
        spark,
        [
            (-5, "abc"),
            (1, "def"),
            (2, "abcdef"),
            (2, "abcdef"),
            (3, "xbcdex"),
            (None, "abcd"),
        ],
    )
    assert rows(remove_repeated_bytes(docs_df, 4), "doc_id", "kept") == [
        (-5, b"abc"),
        (1, b"def"),
        (2, b"abcdef"),
        (3, b"xx"),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_null_corpus(spark, texts):
    assert_equals_brute_force(spark, texts, 100)
