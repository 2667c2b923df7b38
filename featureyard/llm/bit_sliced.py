"""Exact top-k inner product search on a bit-sliced index (based on Rinfret, O'Neil and O'Neil, 2001).

The index is a table of segments. Each segment stores one row bitmap per dimension and per bit of the quantised
components. A query's scores for all rows in a segment are summed slice by slice with AND, OR and XOR. The top
rows are then selected by scanning the sum from its most significant slice down, and ties at the cutoff are
broken by id.

The index stays in storage. Each query block streams the segments and maintains a running top k (see ``shards``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import ranges, find_runs
from featureyard.llm.shards import SEGMENTS_PER_SHARD, ShardedIndex
from featureyard.llm.tables import count_partitions
from featureyard.llm.vectors import SCORE_LIMIT, checked_score, component_matrix
from featureyard.operators.ordering import top_per_group

_SEGMENT_SCHEMA = "segment int, ids array<bigint>, longest double, n_dims int, n_bits int, slices binary"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Compute sums in tiles of this many bitmap words and queries so that they fit in the CPU cache.
_STRIP_WORDS = 32
_QUERY_BATCH = 64


def build_index(
    vectors_df: DataFrame,
    path: str,
    segment_rows: int = 16384,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> ShardedIndex:
    """Write a bit-sliced index of quantised vectors to the new directory ``path``.

    Vectors are hash-partitioned by id into segments of about ``segment_rows`` rows.
    """
    n_segments = count_partitions(vectors_df.count(), segment_rows)

    def build_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        matrix = _to_matrix(table)
        n_bits = _signed_bit_width(np.abs(matrix).max(initial=0))
        slices = np.stack(
            [
                _pack_bitmaps((matrix.T >> bit & 1).astype(bool))
                for bit in range(n_bits)
            ],
            axis=1,
        )
        return pa.table(
            {
                "segment": table["segment"][:1],
                "ids": [table["vec_id"].to_numpy()],
                "longest": [_max_norm(matrix)],
                "n_dims": np.int32([matrix.shape[1]]),
                "n_bits": np.int32([n_bits]),
                "slices": [slices.tobytes()],
            }
        )

    segmented_df = vectors_df.withColumn(
        "segment", F.pmod(F.xxhash64("vec_id"), F.lit(n_segments)).cast("int")
    )
    return ShardedIndex.write(
        segmented_df.groupBy("segment").applyInArrow(build_segment, _SEGMENT_SCHEMA),
        path,
        segments_per_shard,
    )


def search(
    index: ShardedIndex, queries_df: DataFrame, k: int = 20, block_rows: int = 1024
) -> DataFrame:
    """Return the top ``k`` inner products per quantised query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Self-matches are excluded by id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Shorter vectors are treated as zero-padded. The index and the queries may each be empty. Intermediate
    sums use as many slices as needed; overflow is an error only if a component or returned score exceeds 64 bits.
    """

    def search_block(query_block: pa.Table, segments: Iterator[pa.Table]) -> pa.Table:
        hits = np.empty((3, 0), np.int64)
        for segment in segments:
            hits = np.hstack([hits, _search_segment(segment, query_block, k)])
            hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
            hits = hits[:, ranges(0, find_runs(hits[0])[1]) < k]
        return pa.table(list(hits), names=["query_id", "vec_id", "score"])

    hits_df = index.scan(
        queries_df.select("vec_id", "components"),
        search_block,
        _HITS_SCHEMA,
        block_rows,
    )
    top_k_df = top_per_group(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select(
        "query_id",
        F.col("place").alias("rank"),
        "vec_id",
        checked_score(F.col("score")).alias("score"),
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    matrix = component_matrix(table)
    if np.abs(matrix).max() >= 2.0**63:
        raise OverflowError(
            "A quantised component does not fit in 64 bits; use a smaller scale"
        )
    return matrix.astype(np.int64)


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(float), axis=1).max())


def _signed_bit_width(magnitude: float) -> int:
    return int(magnitude).bit_length() + 1


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of booleans into 64-bit words."""
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _search_segment(segment: pa.Table, query_block: pa.Table, k: int) -> np.ndarray:
    ids = segment["ids"][0].values.to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    queries = _to_matrix(query_block)
    shape = (
        segment["n_dims"][0].as_py(),
        segment["n_bits"][0].as_py(),
        count_partitions(len(ids), 64),
    )
    slices = np.frombuffer(segment["slices"][0].as_buffer(), np.uint64).reshape(shape)
    # The product of the norms bounds every score, and intermediate overflow is harmless in two's complement.
    bit_width = _signed_bit_width(
        segment["longest"][0].as_py() * _max_norm(queries) * 1.001 + 1
    )

    strips = (
        slices[:, :, start : start + _STRIP_WORDS]
        for start in range(0, shape[2], _STRIP_WORDS)
    )
    sums = np.concatenate(
        [_weighted_sums(strip, queries, bit_width) for strip in strips], axis=2
    )
    query_idx, row_idx = _top_k_rows(sums, _pack_bitmaps(ids != query_ids[:, None]), k)

    bits = (
        sums[:, query_idx, row_idx >> 6] >> (row_idx & 63).astype(np.uint64) & 1
    ).astype(np.int64)
    bits[-1] *= -1
    scores = (
        bits.astype(np.int64 if bit_width < 64 else object)
        << np.arange(bit_width)[:, None]
    ).sum(axis=0)
    return np.stack(
        [
            query_ids[query_idx],
            ids[row_idx],
            np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64),
        ]
    )


class _CarrySaveAccumulator:
    """Accumulates bit-sliced integers (least significant slice first), deferring carry propagation to ``total``."""

    def __init__(self, *shape: int) -> None:
        self._digits = np.zeros(shape, np.uint64)
        self._carries = np.zeros(shape, np.uint64)

    def add(self, slices: np.ndarray, shift: int = 0) -> None:
        """Add ``slices * 2 ** shift`` by applying a full adder to all slices at once."""
        digits = self._digits[shift:]
        carries = self._carries[shift:]
        slices = slices[: len(slices) - shift]
        partial_sum = digits ^ carries
        carry_out = digits & carries
        carry_out |= partial_sum & slices
        np.bitwise_xor(partial_sum, slices, out=digits)
        carries[:1], carries[1:] = 0, carry_out[:-1]

    def total(self) -> np.ndarray:
        result = self._digits ^ self._carries
        carry = np.zeros_like(self._digits[0])
        for partial_sum, generated_carry in zip(result, self._digits & self._carries):
            carry, partial_sum[:] = (
                generated_carry | partial_sum & carry,
                partial_sum ^ carry,
            )
        return result


def _weighted_sums(
    slices: np.ndarray, queries: np.ndarray, bit_width: int
) -> np.ndarray:
    """Return bit-sliced inner products with shape ``(bit_width, queries, words)``.

    Each distinct multiple of a dimension is computed once and reused across queries.
    """
    terms = []
    for dim_slices, weights in zip(slices, queries.T):
        unique_weights, inverse = np.unique(weights, return_inverse=True)
        terms.append((_multiples(dim_slices, unique_weights, bit_width), inverse))
    sums = []
    for start in range(0, len(queries), _QUERY_BATCH):
        batch = slice(start, start + _QUERY_BATCH)
        acc = _CarrySaveAccumulator(bit_width, len(queries[batch]), slices.shape[2])
        for multiples, inverse in terms:
            acc.add(multiples.take(inverse[batch], axis=1))
        sums.append(acc.total())
    return np.concatenate(sums, axis=1)


def _multiples(
    dim_slices: np.ndarray, weights: np.ndarray, bit_width: int
) -> np.ndarray:
    """Multiply one dimension by each weight using shift-and-add. Returns shape ``(bit_width, weights, words)``."""
    sign_extended = dim_slices[
        np.minimum(np.arange(bit_width), len(dim_slices) - 1), None, :
    ]
    magnitudes, inverse = np.unique(np.abs(weights), return_inverse=True)
    product = _CarrySaveAccumulator(bit_width, len(magnitudes), dim_slices.shape[1])
    for bit in range(min(int(magnitudes[-1]).bit_length(), bit_width)):
        product.add(sign_extended & _to_word_masks(magnitudes >> bit & 1), bit)
    multiples = product.total().take(inverse, axis=1)
    # Two's complement negation flips every bit above the lowest set bit.
    multiples[1:] ^= np.bitwise_or.accumulate(multiples[:-1]) & _to_word_masks(
        weights < 0
    )
    return multiples


def _to_word_masks(flags: np.ndarray) -> np.ndarray:
    return (-flags.astype(np.int64)).view(np.uint64)[:, None]


def _top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the ``k`` largest sums for each query."""
    selected, tied = np.zeros_like(candidates), candidates
    for higher in (~sums[-1], *sums[-2::-1]):
        tentative = selected | tied & higher
        within_k = _row_popcounts(tentative) <= k
        selected, tied = np.where(within_k, tentative, selected), tied & np.where(
            within_k, ~higher, higher
        )
    n_remaining = k - _row_popcounts(selected)
    selected, tied = (
        np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
        for bitmaps in (selected, tied)
    )
    for query_idx in np.flatnonzero(n_remaining):
        selected[
            query_idx, np.flatnonzero(tied[query_idx])[: n_remaining[query_idx, 0]]
        ] = True
    return np.divmod(np.flatnonzero(selected), selected.shape[1])


def _row_popcounts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64, keepdims=True)
