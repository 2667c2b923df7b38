import random

import pytest

from featureyard.llm import jobs, statements, substrings
from featureyard.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_text,
    assert_matches_sql,
    create_documents_df,
    generate_text,
    table,
    very_long_text,
    words_of,
)
from tests.support import rows


def assert_equals_brute_force(spark, texts, width, **settings):
    actual = sorted(
        remove_repeated_passages(
            create_documents_df(spark, texts), width, **settings
        ).collect()
    )
    seen = set()
    for text, row in zip(texts, actual, strict=True):
        words = words_of(text)
        ngrams = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        seen.update(ngrams)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert {
            pos for span in row.removed_spans for pos in range(*span)
        } == removed_positions
        assert words_of(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert removed_positions or row.kept_text == text


def test_job_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.cut_repeated_passages(spark, medium_dir),
        statements.REPEATED_PASSAGES,
        medium_dir,
    )


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    base = generate_text(0, 150)
    passage = generate_text(1, 60)
    texts = [
        *[mutate_text(base, seed, seed % 4) for seed in range(60)],
        *[
            f"{generate_text(seed, seed % 20)} {passage} {generate_text(-seed, 15)} {passage}"
            for seed in range(10, 70)
        ],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    assert_equals_brute_force(spark, texts, 13, buckets=8)


def test_handles_highly_branching_graph(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 40))) for _ in range(80)]
    assert_equals_brute_force(spark, texts, 4, buckets=2)


@pytest.mark.parametrize("bits", [2, 14, 32])
def test_resolves_fingerprint_collisions_against_source_text(spark, bits):
    texts = [
        f"{generate_text(seed, 50)} {generate_text(seed % 7 + 100, 30)}"
        for seed in range(30)
    ]
    # The final n-grams of these two texts have the same 32-bit fingerprint.
    texts += [
        " ".join([*[f"p{i}" for i in range(30)], last_word])
        for last_word in ("e17289", "e73102")
    ]
    assert_equals_brute_force(spark, texts, 13, fingerprint_bits=bits)


def test_passage_shared_by_all_partitions_is_resalted(spark, monkeypatch):
    monkeypatch.setattr(substrings, "FAN_OUT", 2)
    docs_df = spark.range(30, numPartitions=30).selectExpr(
        "id AS doc_id", "concat('a b c d ', id) AS text"
    )
    walk_counts_df = (
        substrings._find_repeated_edges(docs_df, 3, 32, 8)
        .dropna()
        .distinct()
        .groupBy("bundle")
        .count()
    )
    assert max(row["count"] for row in walk_counts_df.collect()) < 20
    assert (
        rows(remove_repeated_passages(docs_df, 3, buckets=8), "n_removed")
        == [(0,)] + [(4,)] * 29
    )


def test_handles_very_long_text(spark):
    assert_equals_brute_force(
        spark, [very_long_text()[-900:], very_long_text(), very_long_text()[:900]], 13
    )


def test_preserves_whitespace_and_deduplicates_ids(spark):
    docs_df = table(
        spark,
        [
            (-5, "a b c"),
            (2, "x  y\na b c z\t w"),
            (2, "x  y\na b c z\t w"),
            (None, "x y a"),
        ],
    )
    deduplicated_df = remove_repeated_passages(docs_df, 3)
    assert rows(deduplicated_df, "doc_id", "kept_text", "document.score") == [
        (-5, "a b c", "mine"),
        (2, "x  y\nz\t w", "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None], [generate_text(0, 20)]])
def test_handles_corpus_without_duplicates(spark, texts):
    assert_equals_brute_force(spark, texts, 13)
