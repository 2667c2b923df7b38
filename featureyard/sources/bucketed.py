"""Keyed tables stored with Spark's native bucketing, so that small updates stay cheap regardless of table size.

Rows are bucketed and sorted by a hash of their key. Applying updates then shuffles only the updates, and small key
lookups use bucket pruning and Parquet statistics. Spark supports bucketing only for catalog tables, so a folder is
registered as a uniquely named external table just long enough to plan a read or complete a write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureyard.operators.keyed import latest_groups_by_table
from featureyard.sources.files import Folder

# Config key for the bucket count of keyed tables; 0 disables bucketing. If unset, table size determines the count.
KEY_BUCKETS = "spark.featureyard.keyBuckets"
BUCKET_BYTES = 128 << 20
# The largest power of two that Spark allows by default.
MAX_BUCKETS = 1 << 16
# Maximum number of keys to push down as a scan filter. More would touch nearly every bucket anyway.
MAX_NAMED_KEYS = 10_000

# Extract the bucket ID that Spark appends to each file name. Other names yield null, and those files are not pruned.
_BUCKET_ID_EXPR = (
    "try_cast(regexp_extract(_metadata.file_name, '_([0-9]+)[.][^_]*$', 1) AS bigint)"
)


def compute_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return the configured bucket count, or derive one from the table size.

    The derived count is the smallest power of two that keeps the average bucket within ``BUCKET_BYTES``, capped at
    ``MAX_BUCKETS``, or 0 if the table fits in a single bucket.
    """
    exponent = (max(table_bytes - 1, 0) // BUCKET_BYTES).bit_length()
    return int(
        spark.conf.get(
            KEY_BUCKETS, str(min(1 << exponent, MAX_BUCKETS) if exponent else 0)
        )
    )


@dataclass(frozen=True)
class Bucketed:
    key: Sequence[str]
    buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        # A bucket may span several files, so adaptive query execution is free to split skewed partitions.
        rebalanced_df = df.withColumn("_key", F.xxhash64(*self.key)).hint(
            "rebalance", self.buckets, "_key"
        )
        with _temporary_external_table(df.sparkSession, path) as (name, uri):
            rebalanced_df.write.bucketBy(self.buckets, "_key").sortBy(
                "_key"
            ).saveAsTable(name, "parquet", path=uri)

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        return spark.read.schema(schema).parquet(*paths)

    def read_updated(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        for_keys: DataFrame | None,
    ) -> DataFrame:
        """Read the bucketed base table at the first path and apply the updates at the remaining paths.

        Each update replaces all earlier rows with the same key.
        """
        base_path, *update_paths = paths
        with _temporary_external_table(spark, base_path) as (name, uri):
            escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
            bucket_clause = (
                f"CLUSTERED BY (_key) SORTED BY (_key) INTO {self.buckets} BUCKETS"
            )
            columns_ddl = f"{schema.toDDL()}, _key bigint"
            spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION '{escaped_uri}'"
            )
            base_df = spark.table(name)

        if for_keys is not None:
            base_df = self._narrowed(
                base_df, for_keys.select(self._hash(schema).alias("_key"))
            )
        if not update_paths:
            return base_df.drop("_key")

        updates = latest_groups_by_table(
            [self.read(spark, [path], schema) for path in update_paths], self.key
        )
        keys = updates.select(
            self._hash(schema).alias("_fresh_hash"), F.struct(*self.key).alias("_fresh")
        ).distinct()
        # A plain equality would add the key to the join's partitioning and force a shuffle of the bucketed table.
        same_key = F.array_contains(F.array("_fresh"), F.struct(*self.key))
        unchanged_df = base_df.join(
            keys, (F.col("_key") == F.col("_fresh_hash")) & same_key, "left_anti"
        )
        return unchanged_df.drop("_key").unionByName(updates)

    def _narrowed(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter the scan by key hash and bucket file, unless there are more than ``MAX_NAMED_KEYS`` keys.

        Files are filtered explicitly because Spark prunes buckets only in plans that join on the bucket column.
        """
        lookups = (
            keys.distinct()
            .select("_key", F.pmod(F.hash("_key"), F.lit(self.buckets)))
            .take(MAX_NAMED_KEYS + 1)
        )
        if not lookups:
            return rows.limit(0)
        if len(lookups) > MAX_NAMED_KEYS:
            return rows
        hashes, bucket_ids = (
            ", ".join(f"{value}L" for value in set(values)) for values in zip(*lookups)
        )
        return rows.filter(
            f"_key IN ({hashes}) AND coalesce({_BUCKET_ID_EXPR} IN ({bucket_ids}), true)"
        )

    def _hash(self, schema: StructType) -> Column:
        return F.xxhash64(
            *[F.col(name).cast(schema[name].dataType) for name in self.key]
        )


@contextmanager
def _temporary_external_table(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, str]]:
    """Yield a unique table name and the folder's fully qualified URI, then drop the table on exit.

    The table is external, so dropping it does not delete its files.
    """
    name = f"featureyard_{uuid.uuid4().hex}"
    try:
        yield name, unquote(Folder(spark, path).uri())
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
