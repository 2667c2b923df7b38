import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureyard.llm import jobs, statements
from featureyard.llm.quality import (
    FEATURE_BITS,
    QualityModel,
    Thresholds,
    fit_quality_model,
)
from featureyard.llm.tables import read_table
from featureyard.llm.words import hash_slices, hash_windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    generate_text,
    table,
    very_long_text,
    words_of,
)
from tests.support import collect_column, rows


def labels(spark, records):
    return table(spark, records, "doc_id bigint, quality int")


def predict_quality(model, docs, thresholds=Thresholds()):
    return docs.select(
        "doc_id", model.judge("text", thresholds).alias("verdict")
    ).select("doc_id", "verdict.*")


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality_model(create_documents_df(spark, []), labels(spark, []))


def test_job_matches_sql(spark, small_dir):
    assert_matches_sql(
        jobs.judge_quality(spark, small_dir), statements.TEXT_STATISTICS, small_dir
    )


def test_statistics_of_edge_case_texts_match_sql(spark, untrained):
    docs = create_documents_df(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    assert_matches_sql(
        predict_quality(untrained, docs),
        statements.TEXT_STATISTICS,
        documents=docs.toArrow(),
    )


def test_statistics_match_hand_computed_values(spark, untrained):
    predictions = predict_quality(
        untrained, create_documents_df(spark, ["é b c #\né b c #\n \n \né b c # \nx"])
    )
    assert rows(predictions) == [(0, 13, 13, 3, 1, 12, True, False, 0.5)]


def test_rules_at_threshold_boundaries(spark, untrained):
    repetitive_text = (
        f"{generate_text(1, 25)} {generate_text(2, 49)} {generate_text(1, 25)}"
    )
    docs = create_documents_df(
        spark,
        [
            generate_text(0, 49),
            generate_text(0, 50),
            repetitive_text,
            f"{repetitive_text} more",
        ],
    )
    assert collect_column(predict_quality(untrained, docs), "kept") == [
        False,
        True,
        False,
        True,
    ]
    assert (
        collect_column(
            predict_quality(untrained, docs, Thresholds(min_quality=0.6)), "kept"
        )
        == [False] * 4
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    labels_df = read_table(spark, medium_dir, "labels")
    model = fit_quality_model(docs, labels_df.filter("doc_id % 3 > 0"))
    held_out_df = labels_df.filter("doc_id % 3 = 0").select(
        "doc_id", F.col("quality").alias("truth")
    )
    predictions = (
        predict_quality(model, docs)
        .join(held_out_df, "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == row.truth for row in predictions) >= 0.97 * len(predictions)
    assert sum((row.quality - row.truth) ** 2 for row in predictions) < 0.03 * len(
        predictions
    )


def test_probabilities_match_reference_ngram_implementation(spark):
    model = QualityModel(np.random.default_rng(0).normal(size=1 << FEATURE_BITS), -0.3)

    def compute_probability(text):
        encoded = [np.frombuffer(word.encode(), np.uint8) for word in words_of(text)]
        word_hashes = [
            hash_slices(word, np.array([0]), np.array([len(word)]))[0]
            for word in encoded
        ]
        code_points = list(map(ord, f"{text or ''}\n"))
        ngrams = Counter(
            [
                *zip(word_hashes),
                *zip(word_hashes, word_hashes[1:]),
                *zip(code_points, code_points[1:], code_points[2:]),
            ]
        )
        feature_counts = Counter()
        for ngram, count in ngrams.items():
            feature_counts[
                hash_windows(np.array(ngram), len(ngram))[0] % len(model.weights)
            ] += count
        logit = (
            sum(
                model.weights[idx] * math.sqrt(count / feature_counts.total())
                for idx, count in feature_counts.items()
            )
            - 0.3
        )
        return 1 / (1 + math.exp(-logit))

    texts = [*EDGE_CASE_TEXTS, *[generate_text(seed, 20 * seed) for seed in range(9)]]
    assert collect_column(
        predict_quality(model, create_documents_df(spark, texts)), "quality"
    ) == pytest.approx(list(map(compute_probability, texts)))


def test_very_long_text_is_scored_without_truncation(spark, untrained):
    (result,) = predict_quality(
        untrained,
        create_documents_df(spark, [f"{very_long_text()}\n{generate_text(1000, 100)}"]),
    ).collect()
    assert (result.n_words, result.n_dup_lines, result.kept) == (
        400_100,
        1,
        True,
    ) and result.n_repeat_words >= 200


@pytest.mark.parametrize("poor", [1, 2])
def test_calibration_requires_two_minority_class_examples(spark, poor):
    docs = create_documents_df(
        spark,
        [
            generate_text(doc_id, 60, "xyz#" if doc_id < poor else "aeint")
            for doc_id in range(9)
        ],
    )
    assert fit_quality_model(
        docs, labels(spark, [(doc_id, int(doc_id >= poor)) for doc_id in range(9)])
    ).calibrated == (poor == 2)


def test_handles_single_class_invalid_labels_and_duplicate_rows(spark):
    docs = table(
        spark,
        [
            (1, generate_text(1, 60)),
            (1, generate_text(1, 60)),
            (2, None),
            (None, generate_text(2, 60)),
        ],
    )
    model = fit_quality_model(
        docs, labels(spark, [(1, 1), (1, 1), (2, None), (2, 7), (None, 0), (9, 0)])
    )
    assert rows(predict_quality(model, docs), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]
    assert collect_column(predict_quality(model, docs), "quality") == pytest.approx(
        [2 / 3] * 4
    )
    assert predict_quality(model, create_documents_df(spark, [])).isEmpty()
