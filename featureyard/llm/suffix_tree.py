"""Score texts with a word-level probabilistic suffix tree (based on Ron, Singer and Tishby, 1996).

The root is a unigram model of the training corpus with add-half smoothing. Each context smooths the probabilities of
its frequent successors towards its parent's and backs off to the parent for all other words, splitting the remaining
mass proportionally. A context is retained if its distribution diverges significantly from its parent's, or if it is
a suffix of a longer retained context. Each token is predicted from its state, the longest retained context before it.

The tree is stored as a table that grows with the corpus, using the same rules at every scale. A state's log
probability is the root's plus the deltas along the path to that state. Each n-gram therefore stores its score
contribution per occurrence, both as a context and as a successor, and a text's score is a sum over its n-grams.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import (
    MEGABYTE,
    to_list_array,
    to_struct_array,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    iter_chunk_slices,
    ranges,
    find_runs,
    value_counts,
    make_text_udf,
)
from featureyard.llm.key_filter import FILTER_BYTES, BloomFilter
from featureyard.llm.key_table import KeyTable
from featureyard.llm.parcels import (
    FAN_OUT,
    TEXT_BYTES_PER_BUCKET,
    PackedShuffle,
    bucket_count,
    count_text_bytes,
)
from featureyard.llm.scratch import ScratchSpace, materialize
from featureyard.llm.tables import deduplicate_by_id, count_partitions
from featureyard.llm.words import Words
from featureyard.operators.joins import lookup

# End-of-text token, also used as the context of the first word.
END_TOKEN = 0

# An n-gram's contribution per occurrence to a text's known token count, its root log10 probability relative to an
# unknown word, the tree's gain over the root, and the total depth of its states.
_SCORE_TERMS = ("known", "root_gain", "tree_gain", "depth")
# N-gram keys are several times larger than their text, so large inputs are scored in up to this many waves, each
# deleting its temporary files before the next starts. Extra waves are added as the Bloom filter saturates.
_WAVES, _EXTRA_WAVES = 2, 4
# Compute keys in chunks of this many text bytes so that the arrays fit in the CPU cache.
_TEXT_BYTES_PER_STEP = MEGABYTE // 8


class TreeSettings(NamedTuple):
    """Hyperparameters for smoothing and pruning the tree.

    A successor is stored if it occurs at least ``min_count`` times. ``smoothing`` is the parent's weight in tokens.
    A context is retained if its Kullback-Leibler divergence from its parent is at least ``min_divergence`` nats
    and its likelihood-ratio statistic exceeds ``min_statistic`` per stored successor.
    """

    max_depth: int = 3
    min_count: int = 5
    smoothing: float = 100.0
    min_divergence: float = 0.005
    min_statistic: float = 6.63


class PerformanceSettings(NamedTuple):
    """Tuning options that do not affect results.

    N-grams that account for at least ``hot_share`` of the training tokens (at most ``1 / hot_share`` per length) are
    sent to every task. The rest are looked up in storage. Inputs under ``wave_size`` tokens or bytes run in one wave.
    """

    hot_share: float = 1e-6
    filter_bytes: int = FILTER_BYTES
    wave_size: int = 20 * MEGABYTE
    text_per_bucket: int = TEXT_BYTES_PER_BUCKET
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class WordModel:
    """A fitted suffix tree language model.

    ``grams`` holds the ``key``, training ``count`` and score terms of each word, state and successor of a state.
    """

    grams: DataFrame
    max_depth: int
    train_tokens: int
    root_mass: float

    def score(
        self, docs: DataFrame, performance: PerformanceSettings = PerformanceSettings()
    ) -> DataFrame:
        """Return one row per document with the log10 probability of its full text.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` those seen in training. ``base_score`` uses
        only the root, while ``score`` uses the full tree. ``mean_depth`` is the average context length used.

        Null text is treated as empty and has only the end token. Duplicate and null IDs are handled by
        ``deduplicate_by_id``. Other columns are ignored, long texts are not truncated, and empty input returns no rows.
        """
        sums = self._sums(deduplicate_by_id(docs.select("doc_id", "text")), performance)
        base_score = F.col("n_tokens") * math.log10(0.5 / self.root_mass) + F.col(
            "root_gain"
        )
        return sums.select(
            "doc_id",
            "n_tokens",
            F.col("known").cast("bigint").alias("n_known"),
            F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + F.col("tree_gain")).alias("score"),
            (F.col("depth") / F.col("n_tokens")).alias("mean_depth"),
        )

    def _sums(self, texts: DataFrame, performance: PerformanceSettings) -> DataFrame:
        """Return each document's token count and the score terms summed over its n-grams."""
        is_hot = F.col("count") >= performance.hot_share * self.train_tokens
        hot = self.grams.where(is_hot).select("key", *_SCORE_TERMS).toArrow()
        hot_keys = pd.Index(hot["key"].to_numpy())
        hot_terms = np.column_stack([hot[name] for name in _SCORE_TERMS])
        tree_lookup = _TreeLookup(
            self.max_depth,
            BloomFilter.of(self.grams, performance.filter_bytes),
            hot_keys,
            hot_terms,
        )
        term_fields = ", ".join(f"{name}: double" for name in _SCORE_TERMS)
        lookup_udf = make_text_udf(
            tree_lookup.read,
            f"struct<n_tokens: bigint, {term_fields}, others: array<bigint>>",
        )

        def score_wave(wave: DataFrame) -> DataFrame:
            with ScratchSpace(texts.sparkSession) as scratch:
                hot_sums = scratch.table(
                    wave.withColumn("reading", lookup_udf("text")).select(
                        "doc_id", "reading.*"
                    )
                )
                cold_sums = cold_table.sums(
                    hot_sums.select("doc_id", F.col("others").alias("keys")),
                    performance.fan_out,
                )
                partial_sums = hot_sums.drop("others").unionByName(
                    cold_sums, allowMissingColumns=True
                )
                return shared_scratch.table(_sum_by(partial_sums, "doc_id"))

        text_bytes = count_text_bytes(texts)
        n_waves = min(
            count_partitions(text_bytes, performance.wave_size),
            _WAVES + round(_EXTRA_WAVES * tree_lookup.stored.false_share()),
        )
        wave_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_waves))
        n_buckets = count_partitions(text_bytes / n_waves, performance.text_per_bucket)
        with ScratchSpace(texts.sparkSession) as shared_scratch:
            cold_table = KeyTable(
                self.grams.where(~is_hot),
                _SCORE_TERMS,
                shared_scratch.path(),
                n_buckets,
            )
            return materialize(
                _union_by_name(
                    score_wave(texts.where(wave_id == i)) for i in range(n_waves)
                )
            )


class _TreeLookup(NamedTuple):
    """Task-local lookup data: a Bloom filter of all tree keys and the score terms of the hot n-grams."""

    max_depth: int
    stored: BloomFilter
    hot_keys: pd.Index
    hot_terms: np.ndarray

    def read(self, texts: pa.Array) -> pa.Array:
        """Return each text's token count, hot n-gram sums, and candidate keys to look up in storage (``others``)."""
        return pa.concat_arrays(
            [self._read_step(chunk) for chunk in _split_text_batches(texts)]
        )

    def _read_step(self, texts: pa.Array) -> pa.Array:
        levels, sizes = _ngram_keys(texts, self.max_depth + 1)
        is_candidate = np.stack([self.stored.passes(level) for level in levels], axis=1)
        is_candidate[sizes_to_offsets(sizes)[:-1]] = False
        indices = np.flatnonzero(is_candidate)
        keys, text_indices = (
            np.stack(levels, axis=1).take(indices),
            sizes_to_parent_indices(sizes)[indices // len(levels)],
        )
        hot_indices = self.hot_keys.get_indexer(keys)
        is_hot = hot_indices >= 0
        cold_keys = to_list_array(
            keys[~is_hot], np.bincount(text_indices[~is_hot], minlength=len(texts))
        )
        terms, text_indices = (
            self.hot_terms.take(hot_indices[is_hot], axis=0),
            text_indices[is_hot],
        )
        sums = [
            np.bincount(text_indices, term, len(texts)).astype(float)
            for term in terms.T
        ]
        return to_struct_array(
            n_tokens=sizes - 1, **dict(zip(_SCORE_TERMS, sums)), others=cold_keys
        )


def fit_word_model(
    docs: DataFrame,
    settings: TreeSettings = TreeSettings(),
    performance: PerformanceSettings = PerformanceSettings(),
) -> WordModel:
    """Fit the model on ASCII-lowercased documents, with one counting pass per n-gram length.

    If the corpus is empty, every token is unknown and has probability 1.
    """
    if settings.max_depth < 1:
        raise ValueError(
            f"The depth of a tree must be at least 1, not {settings.max_depth}"
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    counter = _NgramCounter(
        texts, bucket_count(texts, performance.text_per_bucket), performance.fan_out
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        unigrams = scratch.table(counter.words())
        n_tokens = unigrams.agg(F.sum("count")).first()[0] or 0
        root_mass = n_tokens + 0.5 * (unigrams.count() + 1)

        def build_next_level(lower_order: DataFrame, length: int) -> DataFrame:
            ngrams = counter.grams(
                length,
                BloomFilter.of(lower_order, performance.filter_bytes),
                settings.min_count,
            )
            with ScratchSpace(docs.sparkSession) as level_scratch:
                return scratch.table(
                    _with_smoothed_probability(
                        level_scratch.table(ngrams), lower_order, settings.smoothing
                    )
                )

        root_columns = {
            "suffix": F.lit(None).cast("bigint"),
            "probability": (F.col("count") + 0.5) / root_mass,
        }
        levels = [
            unigrams.where(F.col("count") >= settings.min_count).withColumns(
                root_columns
            )
        ]
        for length in range(2, settings.max_depth + 2):
            levels.append(build_next_level(levels[-1], length))

        root_terms = unigrams.withColumns(
            {"known": F.lit(1.0), "root_gain": F.log10(2 * F.col("count") + 1)}
        )
        terms = root_terms.unionByName(
            _tree_terms(levels[1:], settings, scratch), allowMissingColumns=True
        )
        return WordModel(
            materialize(_sum_by(terms, "key", "count").fillna(0.0)),
            settings.max_depth,
            n_tokens,
            root_mass,
        )


def _split_text_batches(texts: pa.Array) -> list[pa.Array]:
    return [texts[rows] for rows in iter_chunk_slices(texts, _TEXT_BYTES_PER_STEP)]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _sum_by(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in group_cols]
    )


def _ngram_keys(
    texts: pa.Array, max_length: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the key of the n-gram ending at each token, for each length, and the token count of each text.

    Token counts include both boundary tokens. N-grams that cross into the previous text are never counted,
    so their keys do not appear in any table.
    """
    words = Words(pc.ascii_lower(texts))
    offsets = sizes_to_offsets(words.counts + 2)
    levels = [np.full(offsets[-1], END_TOKEN)]
    levels[0][ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    while len(levels) < max_length:
        levels.append(_combine_keys(np.roll(levels[-1], 1), levels[-1]))
    return levels, words.counts + 2


def _combine_keys(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from the keys of their (n-1)-gram prefixes and suffixes."""
    return mix64(~prefixes) + suffixes


def _suffix_keys(keys: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    return keys - mix64(~prefixes)


class _NgramCounter(NamedTuple):
    """Count n-grams across the corpus.

    Counts are pre-aggregated per batch and merged at each intermediate shuffle stage, so even an n-gram that
    occurs in every batch reaches its bucket as only a few entries.
    """

    texts: DataFrame
    buckets: int
    fan_out: int

    def words(self) -> DataFrame:
        """Return the ``key`` and ``count`` of each distinct token."""

        def tokenize(chunk: pa.Array) -> np.ndarray:
            (tokens,), sizes = _ngram_keys(chunk, 1)
            return np.delete(tokens, sizes_to_offsets(sizes)[:-1])

        def count_batch(_: np.ndarray, batch: pa.Array) -> np.ndarray:
            return np.stack(
                value_counts(
                    np.concatenate(
                        [tokenize(chunk) for chunk in _split_text_batches(batch)]
                    )
                )
            )

        def finalize_counts(entries: np.ndarray) -> pa.Table:
            return pa.table(list(_sum_counts_by_key(entries)), ["key", "count"])

        return self._sent(count_batch).receive(
            finalize_counts, "key bigint, count bigint"
        )

    def grams(
        self, length: int, lower_order_filter: BloomFilter, least: int
    ) -> DataFrame:
        """Return n-grams of ``length`` that occur at least ``least`` times, with their prefix and suffix keys.

        An n-gram's prefix and suffix are at least as frequent as the n-gram itself, so it is pruned before the
        shuffle if either is missing from ``lower_order_filter``.
        """

        def extract_candidates(chunk: pa.Array) -> np.ndarray:
            (*_, lower_order_keys), sizes = _ngram_keys(chunk, length - 1)
            is_frequent = lower_order_filter.passes(lower_order_keys)
            ends = np.flatnonzero(
                is_frequent & np.roll(is_frequent, 1) & (ranges(0, sizes) >= length - 1)
            )
            prefixes = lower_order_keys[ends - 1]
            return np.stack(
                [
                    _combine_keys(prefixes, lower_order_keys[ends]),
                    prefixes,
                    np.ones_like(ends),
                ]
            )

        def count_batch(_: np.ndarray, batch: pa.Array) -> np.ndarray:
            return _sum_counts_by_key(
                np.hstack(
                    [extract_candidates(chunk) for chunk in _split_text_batches(batch)]
                )
            )

        def finalize_counts(entries: np.ndarray) -> pa.Table:
            keys, prefixes, counts = _sum_counts_by_key(entries, least)
            return pa.table(
                {
                    "key": keys,
                    "prefix": prefixes,
                    "suffix": _suffix_keys(keys, prefixes),
                    "count": counts,
                }
            )

        return self._sent(count_batch).receive(
            finalize_counts, "key bigint, prefix bigint, suffix bigint, count bigint"
        )

    def _sent(
        self, count_batch: Callable[[np.ndarray, pa.Array], np.ndarray]
    ) -> PackedShuffle:
        def merge_partial_counts(entries: np.ndarray, reached: int) -> np.ndarray:
            return _sum_counts_by_key(entries) if reached > 1 else entries

        return PackedShuffle.from_documents(
            self.texts, count_batch, self.buckets, self.fan_out, merge_partial_counts
        )


def _sum_counts_by_key(entries: np.ndarray, least: int = 1) -> np.ndarray:
    """Sum counts (last field) by key (first field), keeping keys with a total of at least ``least``."""
    order = _argsort_hashes(entries[0])
    starts = find_runs(entries[0][order])[0]
    counts = np.diff(
        sizes_to_offsets(entries[-1][order])[np.append(starts, len(order))]
    )
    totals = entries.take(order[starts[counts >= least]], axis=1)
    totals[-1] = counts[counts >= least]
    return totals


def _argsort_hashes(keys: np.ndarray) -> np.ndarray:
    """Argsort hashes by packing their indices into the low bits and sorting. Several times faster than ``argsort``."""
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    presorted = keys[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def _with_smoothed_probability(
    ngrams: DataFrame, lower_order: DataFrame, smoothing: float
) -> DataFrame:
    """Add the ``probability`` of each n-gram's last word given its prefix, and the parent's estimate ``by_parent``."""
    parents = lower_order.select("key", "probability").toDF("suffix", "by_parent")
    contexts = lower_order.select("key", "suffix", "count").toDF(
        "prefix", "parent", "context_count"
    )
    joined = lookup(
        lookup(ngrams, parents, ["suffix"]), contexts, ["prefix"], keys_like=ngrams
    )
    probability = (F.col("count") + smoothing * F.col("by_parent")) / (
        F.col("context_count") + smoothing
    )
    return joined.withColumn("probability", probability)


def _tree_terms(
    levels: Sequence[DataFrame], settings: TreeSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return the retained contexts' backoff terms, which apply to any next word, and their successors' corrections."""
    ngrams = _union_by_name(levels)
    contexts = scratch.table(_evaluate_contexts(ngrams, settings))
    states = contexts.where("diverges")
    for _ in levels[1:]:
        with_parents = states.select(
            F.explode(F.array("key", "parent")).alias("key")
        ).distinct()
        states = contexts.join(with_parents, "key")
    states = scratch.table(
        states.select("key", "count", "tree_gain", F.lit(1.0).alias("depth"))
    )

    backoffs = states.select("key", "tree_gain").toDF("prefix", "rest_gain")
    correction = F.log10(F.col("probability") / F.col("by_parent")) - F.col("rest_gain")
    corrections = (
        lookup(ngrams, backoffs, ["prefix"])
        .select("key", "count", correction.alias("tree_gain"))
        .dropna()
    )
    return states.unionByName(scratch.table(corrections), allowMissingColumns=True)


def _evaluate_contexts(ngrams: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute each context's log10 backoff weight (``tree_gain``) and whether it ``diverges`` from its parent."""
    prob = F.col("probability")
    parent_prob = F.col("by_parent")
    residual, parent_residual = (
        F.greatest(1 - F.sum(p), F.lit(sys.float_info.epsilon))
        for p in (prob, parent_prob)
    )
    divergence = F.sum(prob * F.log(prob / parent_prob)) + residual * F.log(
        residual / parent_residual
    )
    is_significant = 2 * F.col(
        "context_count"
    ) * divergence > settings.min_statistic * F.count("*")
    return (
        ngrams.groupBy("prefix", "parent", "context_count")
        .agg(
            F.log10(residual / parent_residual),
            is_significant & (divergence >= settings.min_divergence),
        )
        .toDF("key", "parent", "count", "tree_gain", "diverges")
    )
