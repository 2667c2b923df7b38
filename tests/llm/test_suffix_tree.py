import math
import random
import zlib
from collections import Counter
from statistics import mean

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from featureyard.llm import jobs, statements
from featureyard.llm.suffix_tree import (
    PerformanceSettings,
    TreeSettings,
    _sum_counts_by_key,
    fit_word_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    table,
)
from tests.support import collect_column, read_arrow, rows

END_TOKEN = " "


def folds(doc_ids, is_held_out):
    return pa.table({"doc_id": doc_ids, "held_out": list(map(is_held_out, doc_ids))})


def find_longest_retained_suffix(history, retained_contexts):
    return next(
        history[start:]
        for start in range(len(history) + 1)
        if history[start:] in retained_contexts
    )


def build_reference_tree(texts, settings):
    """Build a naive reference model and return its P(word | history) function and retained contexts."""
    sequences = [(END_TOKEN, *text.split(), END_TOKEN) for text in texts]
    counts = Counter(
        tokens[pos - depth : pos + 1]
        for tokens in sequences
        for pos in range(1, len(tokens))
        for depth in range(min(pos, settings.max_depth) + 1)
    )
    vocab = [ngram[0] for ngram in counts if len(ngram) == 1] + ["never seen"]
    smoothed_total = sum(counts[word,] + 0.5 for word in vocab)
    distributions = {
        (): {word: (counts[word,] + 0.5) / smoothed_total for word in vocab}
    }
    retained_contexts = {()}
    for context in sorted(
        (ngram for ngram, count in counts.items() if count >= settings.min_count),
        key=len,
    ):
        parent_probs, smoothed_count = (
            distributions[context[1:]],
            counts[context] + settings.smoothing,
        )
        frequent_words = [
            word for word in vocab if counts[*context, word] >= settings.min_count
        ]
        explicit_probs = {
            word: (counts[*context, word] + settings.smoothing * parent_probs[word])
            / smoothed_count
            for word in frequent_words
        }
        backoff_weight = (1 - sum(explicit_probs.values())) / (
            1 - sum(parent_probs[word] for word in frequent_words)
        )
        distributions[context] = {
            word: explicit_probs.get(word, backoff_weight * parent_probs[word])
            for word in vocab
        }
        assert sum(distributions[context].values()) == pytest.approx(1)
        kl_divergence = sum(
            prob * math.log(prob / parent_probs[word])
            for word, prob in distributions[context].items()
        )
        is_significant = 2 * counts[
            context
        ] * kl_divergence > settings.min_statistic * len(explicit_probs)
        if is_significant and kl_divergence >= settings.min_divergence:
            retained_contexts.update(context[start:] for start in range(len(context)))

    def get_probability(history, word):
        suffix = find_longest_retained_suffix(history, retained_contexts)
        return distributions[suffix].get(word, distributions[suffix]["never seen"])

    return get_probability, retained_contexts


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    scores_df = jobs.score_documents(spark, medium_dir)
    doc_ids = read_arrow(medium_dir, "documents")["doc_id"].to_pylist()
    folds_table = folds(
        doc_ids, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_matches_sql(
        scores_df, statements.UNIGRAM_SCORES, medium_dir, folds=folds_table
    )
    base_score, tree_score = (
        scores_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert base_score < tree_score < 0


@pytest.mark.parametrize(
    "costs",
    [
        PerformanceSettings(),
        PerformanceSettings(hot_share=0.02, wave_size=1),
        PerformanceSettings(hot_share=1, filter_bytes=8),
        PerformanceSettings(
            hot_share=1, filter_bytes=8, text_per_bucket=1000, fan_out=2
        ),
    ],
)
def test_scores_match_reference_across_performance_settings(spark, costs):
    rng = random.Random(0)
    phrases = ["a b c d", "e b c f", "g c h", "i", "j", "k", "a b c d"]
    texts = [
        " ".join(rng.choices([*phrases, f"rare{i % 150}"], k=rng.randint(0, 9)))
        for i in range(300)
    ]
    settings = TreeSettings(smoothing=10)
    unseen_texts = ["d c b a", "novel a b c novel", ""]
    get_probability, retained_contexts = build_reference_tree(texts, settings)
    assert ("a", "b", "c") in retained_contexts and ("i", "a") not in retained_contexts

    model = fit_word_model(create_documents_df(spark, texts), settings, costs)
    sequences = [(END_TOKEN, *text.split(), END_TOKEN) for text in texts + unseen_texts]
    expected_scores = [
        sum(
            math.log10(get_probability(tokens[:pos], tokens[pos]))
            for pos in range(1, len(tokens))
        )
        for tokens in sequences
    ]
    expected_depths = [
        mean(
            len(find_longest_retained_suffix(tokens[:pos], retained_contexts))
            for pos in range(1, len(tokens))
        )
        for tokens in sequences
    ]
    scores_df = model.score(create_documents_df(spark, texts + unseen_texts), costs)
    assert collect_column(scores_df, "score") == pytest.approx(expected_scores)
    assert collect_column(scores_df, "mean_depth") == pytest.approx(expected_depths)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(
            st.integers(-4, 4) | st.integers(-(2**63), 2**63 - 1), st.integers(1, 2**40)
        )
    )
)
def test_sums_counts_when_keys_differ_only_in_low_bits(entries):
    expected = sum((Counter({key: count}) for key, count in entries), Counter())
    totals = _sum_counts_by_key(np.array(entries, np.int64).reshape(-1, 2).T, least=3)
    assert totals.T.tolist() == sorted(
        [key, count] for key, count in expected.items() if count >= 3
    )


def test_learns_next_word_with_low_relative_frequency(spark):
    filler_df = spark.range(100, 700, numPartitions=8).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    docs_df = (
        create_documents_df(spark, ["open sesame"] * 5)
        .select("doc_id", "text")
        .union(filler_df)
    )
    (scored_row,) = (
        fit_word_model(docs_df)
        .score(create_documents_df(spark, ["open sesame"]))
        .collect()
    )
    unigram_prob = 5.5 / (6_000_615 + 2.5)
    first_word_prob = (5 + 100 * unigram_prob) / (605 + 100)
    assert scored_row.score - scored_row.base_score == pytest.approx(
        math.log10(first_word_prob / unigram_prob)
    )


def test_edge_case_rows_match_sql(spark):
    docs_df = table(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "no id")],
    )
    scores_df = (
        fit_word_model(docs_df)
        .score(docs_df)
        .selectExpr("doc_id", "false AS held_out", "* EXCEPT (doc_id)")
    )
    unique_docs = create_documents_df(spark, EDGE_CASE_TEXTS).toArrow()
    folds_table = folds(range(len(EDGE_CASE_TEXTS)), lambda _: False)
    assert_matches_sql(
        scores_df, statements.UNIGRAM_SCORES, documents=unique_docs, folds=folds_table
    )
    assert all(-math.inf < score < 0 for score in collect_column(scores_df, "score"))


def test_handles_empty_tables(spark):
    model = fit_word_model(create_documents_df(spark, []))
    assert rows(model.score(create_documents_df(spark, ["two words"]))) == [
        (0, 3, 0, 0, 0.0, 0.0, 0.0)
    ]
    assert model.score(create_documents_df(spark, [])).isEmpty()
