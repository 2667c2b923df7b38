"""Language identification with hyperdimensional vectors (based on Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by rotating its letter vectors by position and
multiplying them (binding). A text profile is the sum of its n-gram vectors (bundling), and a language prototype is
the sum of its training profiles. The predicted language is the one whose prototype has the highest cosine similarity
to the text's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import (
    to_list_array,
    to_struct_array,
    mix64,
    factorize,
    sizes_to_parent_indices,
    iter_chunk_slices,
    value_counts,
    make_text_udf,
    use_small_batches,
)
from featureyard.llm.words import code_points, hash_windows
from featureyard.operators.batches import to_matrix

UNDETERMINED = "und"
# Prototypes are shipped to every task, so reject a language column with more distinct values than this.
MAX_LANGUAGES = 4096

# Number of texts and n-grams to process at a time when computing profiles.
_TEXT_BLOCK = 256
_GRAM_BLOCK = 2048


class Encoder(NamedTuple):
    """Encodes texts as profile vectors. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def profiles(
        self, texts: pa.Array, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Sum the text profiles by ``group_ids`` and return ``num_groups`` vectors.

        An n-gram's weight is logarithmic in its count within a text, so repeated words cannot dominate a profile.
        """
        letters, text_indices = _extract_letters(texts, self.order)
        hashes = hash_windows(letters, self.order)
        starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[self.order - 1 :]
        )
        unique_hashes, ngram_ids = factorize(hashes[starts])
        ngram_starts = np.empty(len(unique_hashes), np.int64)
        ngram_starts[ngram_ids] = starts
        keys, counts = value_counts(ngram_ids << 32 | text_indices[starts])
        ngram_ids = keys >> 32
        rows = group_ids[keys & 0xFFFFFFFF]
        weights = np.frexp(counts)[1]

        sums = np.zeros((num_groups, self.dimensions))
        for offset in range(0, len(unique_hashes), _GRAM_BLOCK):
            vectors = self.bind(
                letters[
                    ngram_starts[offset : offset + _GRAM_BLOCK, None]
                    + np.arange(self.order)
                ]
            )
            block = slice(*np.searchsorted(ngram_ids, [offset, offset + _GRAM_BLOCK]))
            block_weights = np.bincount(
                rows[block] * len(vectors) + ngram_ids[block] - offset,
                weights[block],
                num_groups * len(vectors),
            )
            sums += block_weights.astype(np.float32).reshape(num_groups, -1) @ vectors
        return sums

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as an n-gram vector. Signs are stored as bits, so multiplication is XOR."""
        bound = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for letters in ngrams.T:
            bound = np.roll(bound, 1, axis=1) ^ self._letter_bits(letters)
        return (1 - 2 * np.unpackbits(bound, axis=1).view(np.int8)).astype(np.float32)

    def _letter_bits(self, letters: np.ndarray) -> np.ndarray:
        unique_letters, codes = factorize(np.ascontiguousarray(letters, np.int64))
        seeds = mix64(unique_letters + (self.seed << 21))
        return mix64(seeds[:, None] + np.arange(self.dimensions // 64)).view(np.uint8)[
            codes
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order and their L2-normalized prototypes."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Predict the language of each text, returning a struct of ``lang_pred`` and ``score``.

        The score is the cosine similarity to the predicted language's prototype, clipped at 0. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages. Ties resolve to the
        first language. Each row is classified independently, using only its full text.
        """
        return make_text_udf(
            self._identify, "struct<lang_pred: string, score: double>"
        )(text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for offset in range(0, len(texts) if self.languages else 0, _TEXT_BLOCK):
            block = texts[offset : offset + _TEXT_BLOCK]
            profiles = self.encoder.profiles(block, np.arange(len(block)), len(block))
            rows = np.flatnonzero(profiles.any(axis=1))
            cosines = _normalize_rows(profiles[rows]) @ self.prototypes.T
            predictions[offset + rows], scores[offset + rows] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=scores,
        )


def fit_language_model(docs: DataFrame, encoder: Encoder = Encoder()) -> LanguageModel:
    """Fit one prototype per language from rows with a non-null ``lang`` and at least one letter in ``text``.

    Rows are not deduplicated. Each task pre-aggregates its rows, so even a heavily skewed language shuffles only one
    vector per task.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                encoded = batch["lang"][chunk].dictionary_encode()
                totals = encoder.profiles(
                    batch["text"][chunk],
                    encoded.indices.to_numpy(),
                    len(encoded.dictionary),
                )
                for lang, total in zip(encoded.dictionary.to_pylist(), totals):
                    sums[lang] = sums.get(lang, 0) + total
        if sums:
            vectors = to_list_array(
                np.concatenate(list(sums.values())),
                np.full(len(sums), encoder.dimensions),
            )
            yield pa.record_batch({"lang": list(sums), "vector": vectors})

    use_small_batches(docs.sparkSession)
    labelled = docs.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        aggregate_partition, "lang string, vector array<double>"
    ).select("lang", F.posexplode("vector"))
    totals = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    vector = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    lang_vectors = (
        totals.groupBy("lang")
        .agg(vector.alias("vector"))
        .filter(F.exists("vector", lambda total: total != 0))
    )
    collected = lang_vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(collected) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    prototypes = _normalize_rows(to_matrix(collected["vector"], encoder.dimensions))
    return LanguageModel(encoder, tuple(collected["lang"].to_pylist()), prototypes)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _extract_letters(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letter code points of all texts and the index of the text each belongs to.

    Each run of non-letters collapses to a single 0. A text with letters ends with one 0 and is left-padded with
    enough zeros for even a single letter to produce an n-gram.
    """
    points, lengths = code_points(texts)
    is_present = np.zeros(points.max() + 1, bool)
    is_present[points] = True
    lowercase_lookup = np.zeros(len(is_present), np.int32)
    lowercase_lookup[is_present] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, np.flatnonzero(is_present))
    ]

    letters = lowercase_lookup[points]
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    counts = np.add.reduceat(keep_mask, np.cumsum(lengths) - lengths, dtype=np.int64)
    padding = max(order - 2, 1) * (counts > 0)
    return np.insert(
        letters[keep_mask], np.repeat(np.cumsum(counts) - counts, padding), 0
    ), sizes_to_parent_indices(counts + padding)
