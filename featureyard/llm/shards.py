"""A sharded vector index that is searched directly from storage.

The index consists of segments, each stored as one wide row in its own Parquet file. A shard is a directory of several
segments. Each task streams one shard for one block of queries, keeping only the best rows so far. The index is
therefore neither shuffled nor broadcast, each query is replicated once per shard, and a task holds one segment in
memory at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.llm.tables import count_partitions, iter_parquet_files
from featureyard.sources.files import Folder

SEGMENTS_PER_SHARD = 32

_MIN_BLOCK_ROWS = 32
_MAX_TASKS = 200_000


class ShardedIndex:
    """An index stored at ``path``, which tasks must be able to read through Arrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self._uri = folder.uri().rstrip("/")
        self.shards = folder.read_json("_shards.json")

    @classmethod
    def write(
        cls,
        segments: DataFrame,
        path: str,
        segments_per_shard: int = SEGMENTS_PER_SHARD,
    ) -> Self:
        """Write one row per ``segment`` number to a new directory, partitioned by shard."""
        sharded = segments.withColumn(
            "shard", F.floor(F.col("segment") / segments_per_shard)
        )
        sharded.write.options(maxRecordsPerFile=1, compression="zstd").partitionBy(
            "shard"
        ).parquet(path)
        folder = Folder(segments.sparkSession, path)
        folder.write_json(
            "_shards.json",
            [name for name in folder.names() if name.startswith("shard=")],
        )
        return cls(segments.sparkSession, path)

    def scan(
        self,
        queries: DataFrame,
        search: Callable[[pa.Table, Iterator[pa.Table]], pa.Table],
        schema: str,
        block_rows: int,
    ) -> DataFrame:
        """Apply ``search`` to each block of about ``block_rows`` queries paired with each shard's segments."""
        uri = self._uri
        n_queries = queries.count()
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            count_partitions(n_queries, block_rows),
            min(n_cores, n_queries // _MIN_BLOCK_ROWS),
        )

        def search_shard(block: pa.Table) -> pa.Table:
            return search(block, iter_parquet_files(f"{uri}/{block['shard'][0]}"))

        replicated = queries.withColumns(
            {
                "block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)),
                "shard": F.explode(
                    F.from_json(F.lit(json.dumps(self.shards)), "array<string>")
                ),
            }
        )
        n_tasks = min(max(2 * n_blocks * len(self.shards), 1), _MAX_TASKS)
        return (
            replicated.repartition(n_tasks, "shard", "block")
            .groupBy("shard", "block")
            .applyInArrow(search_shard, schema)
        )
