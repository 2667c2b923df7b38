"""Shuffle large numbers of small entries as compressed blocks instead of individual rows.

A corpus has as many word windows as words, and the overhead of one Spark row per window would far exceed the data
itself. Instead, each task packs its entries for a bucket into one compressed block, and Spark shuffles the blocks.

Entries are stored as an int64 matrix with one column per entry. The low bits of the first row determine the bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import (
    MEGABYTE,
    iter_chunk_slices,
    find_runs,
    use_small_batches,
)
from featureyard.llm.tables import count_partitions

# Each bucket receives the entries for this much text, so task memory does not grow with corpus size.
TEXT_BYTES_PER_BUCKET = 8 * MEGABYTE
TEXT_BYTES_PER_CHUNK = 4 * MEGABYTE
# Maximum fan-out per shuffle stage, to avoid tiny blocks. More buckets require additional stages.
FAN_OUT = 1024
# Approximate number of entries a task unpacks at a time when it does not need the whole bucket.
ENTRIES_PER_BATCH = 2_000_000

_BLOCK_SCHEMA = "bucket bigint, n_fields int, n_entries int, packed binary"
_MAX_TASKS = 200_000

# Takes entries and the current bucket count. The output keys must still map to the same bucket at that count.
type Combiner = Callable[[np.ndarray, int], np.ndarray]


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def bucket_count(docs: DataFrame, bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET) -> int:
    """Return a power-of-two bucket count such that each bucket covers at most ``bytes_per_bucket`` of text."""
    total_bytes = count_text_bytes(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return next_power_of_two(
        max(
            count_partitions(total_bytes, bytes_per_bucket),
            min(parallelism, count_partitions(total_bytes, MEGABYTE)),
        )
    )


def next_power_of_two(minimum: int) -> int:
    return 1 << (minimum - 1).bit_length()


def _identity_combiner(entries: np.ndarray, reached: int) -> np.ndarray:
    return entries


class PackedShuffle:
    """A pending shuffle of packed entries into a power-of-two number of buckets."""

    def __init__(
        self,
        rows: DataFrame,
        buckets: int,
        fan_out: int,
        combiner: Combiner = _identity_combiner,
    ) -> None:
        self._rows = rows
        self._buckets = buckets
        self._fan_out = fan_out
        self._combine = combiner

    @classmethod
    def from_documents(
        cls,
        docs: DataFrame,
        extract_entries: Callable[[np.ndarray, pa.Array], np.ndarray],
        buckets: int,
        fan_out: int = FAN_OUT,
        combiner: Combiner = _identity_combiner,
    ) -> PackedShuffle:
        """Create a shuffle by applying ``extract_entries`` to the IDs and texts of each chunk of documents.

        Partitions are sorted by ``doc_id``, so a retried task emits exactly the same entries.
        ``combiner`` runs before each partitioning step, so it can reduce a hot key stage by stage.
        """

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"], TEXT_BYTES_PER_CHUNK):
                    entries = extract_entries(
                        batch["doc_id"][chunk].to_numpy(), batch["text"][chunk]
                    )
                    yield _partition_entries(
                        combiner(entries, 1), 1, min(buckets, fan_out)
                    )

        use_small_batches(docs.sparkSession)
        input_df = docs.select(
            F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
        return cls(
            input_df.sortWithinPartitions("doc_id").mapInArrow(
                pack_partition, _BLOCK_SCHEMA
            ),
            buckets,
            fan_out,
            combiner,
        )

    @classmethod
    def from_rows(
        cls,
        rows: DataFrame,
        extract_entries: Callable[[pa.RecordBatch], np.ndarray],
        buckets: int,
        fan_out: int = FAN_OUT,
    ) -> PackedShuffle:
        """Create a shuffle by applying ``extract_entries`` to each batch of a materialized table."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _partition_entries(extract_entries(batch), 1, min(buckets, fan_out))
                for batch in batches
            )

        use_small_batches(rows.sparkSession)
        return cls(rows.mapInArrow(pack_partition, _BLOCK_SCHEMA), buckets, fan_out)

    def forward(self, transform: Callable[[np.ndarray], np.ndarray]) -> PackedShuffle:
        """Apply ``transform`` to each bucket's entries and return a new shuffle of the results."""
        initial_buckets = min(self._buckets, self._fan_out)
        rows = self.receive(
            lambda entries: pa.table(
                _partition_entries(transform(entries), 1, initial_buckets)
            ),
            _BLOCK_SCHEMA,
        )
        return PackedShuffle(rows, self._buckets, self._fan_out)

    def forward_in_shares(
        self,
        transform: Callable[[np.ndarray], np.ndarray],
        most: int = ENTRIES_PER_BATCH,
    ) -> PackedShuffle:
        """Like ``forward``, but for a ``transform`` that can process any subset of a bucket's entries.

        This supports arbitrarily skewed keys: adaptive query execution splits a large bucket across tasks, and each
        batch is limited to ``most`` entries unless it consists of a single block.
        """
        num_tasks = min(self._buckets, _MAX_TASKS)
        initial_buckets = min(self._buckets, self._fan_out)
        rows = self._rows
        for reached, next_buckets in self._hops():
            rows = _repartition_in_batches(
                rows,
                partial(_partition_entries, reached=reached, buckets=next_buckets),
                num_tasks,
                most,
            )
        rows = _repartition_in_batches(
            rows,
            lambda entries: _partition_entries(transform(entries), 1, initial_buckets),
            num_tasks,
            most,
        )
        return PackedShuffle(rows, self._buckets, self._fan_out)

    def receive(
        self, transform: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Complete the shuffle and convert each bucket to rows with ``transform``. Entry order is unspecified."""
        rows = self._rows
        num_tasks = min(self._buckets, _MAX_TASKS)
        for reached, next_buckets in self._hops():
            rows = _shuffle_stage(
                rows,
                reached,
                next_buckets,
                self._buckets // reached,
                num_tasks,
                self._combine,
            )

        def process_bucket(blocks: pa.Table) -> pa.Table:
            return transform(_unpack(blocks))

        return (
            rows.repartition(num_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )

    def _hops(self) -> Iterator[tuple[int, int]]:
        """Yield the input and output bucket counts of each remaining shuffle stage."""
        current_buckets = self._fan_out
        while current_buckets < self._buckets:
            yield current_buckets, min(self._buckets, current_buckets * self._fan_out)
            current_buckets *= self._fan_out


def _shuffle_stage(
    rows: DataFrame,
    reached: int,
    next_buckets: int,
    num_salts: int,
    num_tasks: int,
    combiner: Combiner,
) -> DataFrame:
    """Repartition from ``reached`` buckets to ``next_buckets``, salting each input bucket into ``num_salts`` groups."""

    def repartition_blocks(blocks: pa.Table) -> pa.Table:
        return pa.table(
            _partition_entries(
                combiner(_unpack(blocks), reached), reached, next_buckets
            )
        )

    salted_df = rows.withColumn(
        "lane", F.pmod(F.xxhash64("packed"), F.lit(num_salts))
    ).repartition(num_tasks, "bucket", "lane")
    return salted_df.groupBy("bucket", "lane").applyInArrow(
        repartition_blocks, _BLOCK_SCHEMA
    )


def _repartition_in_batches(
    rows: DataFrame,
    partitioner: Callable[[np.ndarray], pa.RecordBatch],
    num_tasks: int,
    most: int,
) -> DataFrame:
    """Apply ``partitioner`` to each bucket in batches. Sorting keeps the batches identical across task retries."""

    def repartition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            partitioner(_unpack(blocks))
            for blocks in _iter_bucket_batches(batches, most)
        )

    sorted_df = rows.hint("rebalance", num_tasks, "bucket").sortWithinPartitions(
        "bucket", "packed"
    )
    return sorted_df.mapInArrow(repartition_blocks, _BLOCK_SCHEMA)


def _iter_bucket_batches(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.Table]:
    """Group consecutive blocks of a bucket into batches of up to ``most`` entries. A larger block is yielded alone."""
    buffer = []
    current_bucket = None
    buffered_entries = 0
    for batch in batches:
        for i, (bucket, size) in enumerate(
            zip(batch["bucket"].to_pylist(), batch["n_entries"].to_pylist())
        ):
            if buffer and (bucket != current_bucket or buffered_entries + size > most):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_entries = [], 0
            buffer.append(batch.slice(i, 1))
            current_bucket = bucket
            buffered_entries = buffered_entries + size
    if buffer:
        yield pa.Table.from_batches(buffer)


def _partition_entries(
    entries: np.ndarray, reached: int, buckets: int
) -> pa.RecordBatch:
    """Partition the entries of one input bucket into one compressed block per non-empty output bucket.

    ``reached`` and ``buckets`` are the total numbers of input and output buckets.
    """
    bucket_ids = entries[0] & (buckets - 1)
    order = np.argsort((bucket_ids // reached).astype(np.uint16), kind="stable")
    bucket_ids, entries = bucket_ids[order], entries.take(order, axis=1)
    starts, sizes = find_runs(bucket_ids)
    codec = pa.Codec("zstd", 1)
    packed = [
        codec.compress(
            _encode_byte_planes(entries[:, start : start + size]), asbytes=True
        )
        for start, size in zip(starts, sizes)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "n_fields": np.full(len(sizes), len(entries), np.int32),
            "n_entries": sizes.astype(np.int32),
            "packed": pa.array(packed, pa.binary()),
        }
    )


def _encode_byte_planes(entries: np.ndarray) -> bytes:
    """XOR-delta encode entries and split them into byte planes, producing long zero runs that compress well."""
    deltas = entries.copy()
    deltas[:, 1:] ^= entries[:, :-1]
    return (
        deltas.view(np.uint8)
        .reshape(*entries.shape, 8)
        .transpose(0, 2, 1)
        .copy()
        .tobytes()
    )


def _unpack(blocks: pa.Table) -> np.ndarray:
    """Decode blocks into entries. The result is independent of block arrival order, so retries are deterministic."""
    blocks = blocks.sort_by("packed")
    num_fields = blocks["n_fields"][0].as_py()
    sizes = blocks["n_entries"].to_pylist()
    entries = np.empty((num_fields, sum(sizes)), np.int64)
    offset = 0
    for size, packed in zip(sizes, blocks["packed"]):
        planes = np.frombuffer(
            pa.decompress(packed.as_buffer(), 8 * num_fields * size, "zstd"), np.uint8
        )
        deltas = (
            planes.reshape(num_fields, 8, size)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int64)[:, :, 0]
        )
        np.bitwise_xor.accumulate(
            deltas, axis=1, out=entries[:, offset : offset + size]
        )
        offset += size
    return entries
