"""Best-fit packing of documents into training sequences of several allowed lengths.

Implements best-fit decreasing for bins of variable size and cost (based on Crainic et al., 2011). Pieces are
processed longest first, and each is assigned to the open bin that would have the least capacity left. If none fits,
a new bin is opened with the size that has the lowest cost per token, given the tokens still to be packed. Finally,
each bin is downsized to the cheapest size that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.scratch import materialize
from featureyard.llm.tables import deduplicate_by_id, count_partitions

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_LONGEST_FIRST_SORT_KEYS = [
    ("n_tokens", "descending"),
    ("doc_id", "ascending"),
    ("piece_no", "ascending"),
]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece_no bigint, token_start bigint, n_tokens bigint, bin_id bigint, bin_offset bigint, "
    "capacity bigint"
)


def sequence_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_parity: float = 32768,
) -> dict[int, float]:
    """Return the cost of a training step for each sequence length, in tokens.

    The cost is a fixed ``overhead`` plus a linear token term and a quadratic attention term. The two terms are equal
    at length ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack all tokens of the ``(doc_id, n_tokens)`` documents into bins. ``costs`` maps allowed lengths to costs.

    Returns one row per piece: ``doc_id``, ``piece_no``, its ``token_start`` and ``n_tokens`` in the document, and
    its ``bin_id``, ``bin_offset`` and the bin's ``capacity``. Only documents exceeding the maximum sequence length
    are split, into pieces of that length plus a remainder. A document with a null or non-positive token count yields
    one empty piece with no bin.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which are packed independently. Ties in length
    are broken by ID. Duplicate and null IDs are handled by ``deduplicate_by_id``, other columns are ignored, and
    empty input returns no rows.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive"
        )
    pieces = _split_documents(doc_lengths, max(costs))

    def pack_shard(shard_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns("shard").sort_by(_LONGEST_FIRST_SORT_KEYS)
        sizes = table["n_tokens"].to_numpy()
        bin_ids, offsets, capacities = pack_best_fit(sizes[sizes > 0].tolist(), costs)
        placements = {
            "bin_id": bin_ids + (shard_key[0].as_py() << 32),
            "bin_offset": offsets,
            "capacity": capacities[bin_ids],
        }
        for name, values in placements.items():
            table = table.append_column(
                name,
                pa.array(
                    np.pad(values, (0, len(sizes) - len(values))), mask=sizes == 0
                ),
            )
        return table

    shard = F.pmod(
        F.xxhash64("doc_id", "piece_no"),
        F.lit(count_partitions(pieces.count(), shard_pieces)),
    )
    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
    )


def _split_documents(doc_lengths: DataFrame, max_length: int) -> DataFrame:
    total_tokens = F.greatest("n_tokens", F.lit(0)).cast("bigint").alias("total")
    deduplicated = deduplicate_by_id(
        materialize(doc_lengths.select(F.col("doc_id").cast("bigint"), total_tokens))
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"),
        F.greatest(F.col("total") - 1, F.lit(0)),
        F.lit(max_length),
    )
    return deduplicated.select(
        "*", F.posexplode(starts).alias("piece_no", "token_start")
    ).select(
        "doc_id",
        F.col("piece_no").cast("bigint"),
        "token_start",
        F.least(F.col("total") - F.col("token_start"), F.lit(max_length)).alias(
            "n_tokens"
        ),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items in the given order. Returns each item's bin ID and offset, and each bin's final capacity."""
    bin_ids, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)
    for size in sizes:
        index = bisect_left(open_bins, (size, 0))
        if index < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = _choose_capacity(costs, size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        np.int64(bin_ids),
        np.int64(offsets),
        np.int64([_choose_capacity(costs, load, load) for load in loads]),
    )


def _choose_capacity(
    costs: Mapping[int, float], min_capacity: int, num_tokens: int
) -> int:
    """Return the capacity >= ``min_capacity`` with the lowest cost per token, given ``num_tokens`` to fill it."""
    return min(
        (cost / min(capacity, num_tokens), capacity)
        for capacity, cost in costs.items()
        if capacity >= min_capacity
    )[1]
