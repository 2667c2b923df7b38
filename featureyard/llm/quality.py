"""Quality filtering: fixed rules on word statistics, then a calibrated classifier on hashed n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import (
    to_list_array,
    to_struct_array,
    interval_mask,
    factorize,
    sizes_to_parent_indices,
    find_runs,
    value_counts,
    make_text_udf,
)
from featureyard.llm.scratch import materialize
from featureyard.llm.tables import bounded_sample
from featureyard.llm.words import Words, code_points, hash_slices, hash_windows

FEATURE_BITS = 16
WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (3,)
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3

_RESULT_SCHEMA = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "base_failed: boolean, kept: boolean, quality: double>"
)
_CALIBRATION_FOLDS = 4


class Thresholds(NamedTuple):
    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on hashed n-grams. If ``calibrated``, the weights and intercept include the calibration."""

    weights: np.ndarray
    intercept: float
    calibrated: bool = False

    def log_odds(self, texts: pa.Array, words: Words) -> np.ndarray:
        text_ids, feature_indices, values = hashed_features(texts, words)
        return (
            np.bincount(text_ids, self.weights[feature_indices] * values, len(texts))
            + self.intercept
        )

    def judge(
        self, text: Column | str, thresholds: Thresholds = Thresholds()
    ) -> Column:
        """Return a struct of text statistics, ``base_failed``, ``kept`` and the probability of high ``quality``.

        A text is kept if it meets the length, repetition and quality thresholds, all of which are inclusive. Null
        is treated as empty, so its statistics are zero and it fails. Long texts are not truncated. Rows are scored
        independently and other columns are ignored, so an empty input returns no rows.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            stats = text_statistics(words)
            too_repetitive = (
                100 * stats["n_repeat_words"]
                > thresholds.max_repeat_percent * words.counts
            )
            fails_rules = (words.counts < thresholds.min_words) | too_repetitive
            quality = np.exp(-np.logaddexp(0, -self.log_odds(texts, words)))
            passes_filter = ~fails_rules & (quality >= thresholds.min_quality)
            return to_struct_array(
                **stats, base_failed=fails_rules, kept=passes_filter, quality=quality
            )

        return make_text_udf(score_batch, _RESULT_SCHEMA)(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    penalty: float = 0.05,
    iterations: int = 15,
) -> QualityModel:
    """Fit a classifier for ``quality`` (0 or 1) on at most ``max_rows`` labelled documents, sampled by id hash.

    About three quarters of each class are used for training, and the rest are held out for Platt scaling. Calibration
    requires two distinct texts per class; with fewer, ``calibrated`` is false. If either class is missing, the model
    always predicts the smoothed positive rate, which is 0.5 when there are no labels. Other label values are ignored,
    and conflicting labels resolve to the minimum.
    """
    valid = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    sample = materialize(
        bounded_sample(docs, max_rows, valid).withColumn("draw", F.xxhash64("text"))
    )
    # Regardless of fold, hold out each class's minimum hash and train on its maximum, so both splits contain the class.
    text_hash = F.col("draw")
    hash_bounds = sample.groupBy("label").agg(F.min("draw"), F.max("draw")).collect()
    is_candidate = (text_hash % _CALIBRATION_FOLDS == 0) | text_hash.isin(
        [min_hash for _, min_hash, _ in hash_bounds]
    )
    sample = sample.withColumn(
        "held",
        is_candidate & ~text_hash.isin([max_hash for *_, max_hash in hash_bounds]),
    )
    counts = np.zeros((2, 2))
    for is_holdout, label, n_rows in sample.groupBy("held", "label").count().collect():
        counts[int(is_holdout), label] = n_rows
    if not counts[0].all():
        n_negative, n_positive = counts.sum(axis=0)
        return QualityModel(
            np.zeros(1 << FEATURE_BITS), math.log((n_positive + 1) / (n_negative + 1))
        )

    features_udf = make_text_udf(_sparse_vectors, VectorUDT())
    train = sample.filter(~F.col("held")).select(
        "label", features_udf("text").alias("features")
    )
    fitted = LogisticRegression(
        regParam=penalty, elasticNetParam=0.5, maxIter=iterations
    ).fit(train)
    model = QualityModel(fitted.coefficients.toArray(), fitted.intercept)
    return (
        _calibrate(model, sample.filter("held"), *counts[1])
        if counts[1].all()
        else model
    )


def _calibrate(
    model: QualityModel, holdout: DataFrame, n_negative: float, n_positive: float
) -> QualityModel:
    """Apply Platt scaling using holdout scores. Targets are smoothed so that separable classes give a finite slope."""
    score_udf = make_text_udf(
        lambda texts: pa.array(model.log_odds(texts, Words(texts))), "double"
    )
    target = F.when(F.col("label") == 1, (n_positive + 1) / (n_positive + 2)).otherwise(
        1 / (n_negative + 2)
    )
    scored = holdout.select(
        array_to_vector(F.array(score_udf("text"))).alias("features"),
        target.alias("target"),
    )
    weighted = scored.select(
        "features",
        F.posexplode(F.array(1 - F.col("target"), "target")).alias("label", "weight"),
    )
    sigmoid = LogisticRegression(weightCol="weight", tol=1e-4).fit(
        materialize(weighted)
    )
    slope = sigmoid.coefficients[0]
    return QualityModel(
        slope * model.weights,
        slope * model.intercept + sigmoid.intercept,
        calibrated=True,
    )


def hashed_features(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised n-gram features in COO format: text indices, feature indices and values.

    Each value is the square root of the feature's relative frequency in its text.
    """
    ngrams = [words.windows(width)[:2] for width in WORD_GRAMS]
    chars, lengths = code_points(texts)
    text_ids = sizes_to_parent_indices(lengths)
    for width in CHARACTER_GRAMS:
        hashes = hash_windows(chars, width)
        within_text = text_ids[: len(hashes)] == text_ids[width - 1 :]
        ngrams.append((hashes[within_text], text_ids[: len(hashes)][within_text]))

    mask = (1 << FEATURE_BITS) - 1
    keys, counts = value_counts(
        np.concatenate([ids << FEATURE_BITS | hashes & mask for hashes, ids in ngrams])
    )
    text_ids = keys >> FEATURE_BITS
    return (
        text_ids,
        keys & mask,
        np.sqrt(counts / np.bincount(text_ids, counts)[text_ids]),
    )


def _sparse_vectors(texts: pa.Array) -> pa.Array:
    text_ids, feature_indices, values = hashed_features(texts, Words(texts))
    sizes = np.bincount(text_ids, minlength=len(texts))
    return to_struct_array(
        type=np.zeros(len(texts), np.int8),
        size=np.full(len(texts), 1 << FEATURE_BITS, np.int32),
        indices=to_list_array(feature_indices.astype(np.int32), sizes),
        values=to_list_array(values, sizes),
    )


def text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Count the words, word characters, symbols, duplicate lines and words in repeated n-grams of each text."""

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_offsets))

    is_continuation_byte = words.data & 0xC0 == 0x80
    return {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(words.ends - words.starts)
        - count_bytes(is_continuation_byte),
        "n_symbols": count_bytes(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == 0x0A)
    line_of_word = np.searchsorted(newlines, words.starts)
    first_words = find_runs(line_of_word)[0]
    lines = line_of_word[first_words]
    text_ids = sizes_to_parent_indices(words.counts)[first_words]
    hashes = hash_slices(words.data, np.append(0, newlines + 1)[lines], newlines[lines])
    codes = factorize(hashes + text_ids)[1]
    is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return np.bincount(text_ids[is_duplicate], minlength=len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = words.windows(REPEAT_WIDTH)
    codes = factorize(windows.hashes + windows.owners)[1]
    repeat_starts = (words.offsets[windows.owners] + windows.places)[
        np.bincount(codes)[codes] > 1
    ]
    return words.sum_by_text(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WIDTH, len(words))
    )
