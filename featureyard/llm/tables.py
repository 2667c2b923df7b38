"""Corpus table schemas and helpers for reading, deduplicating and sampling rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.llm.arrays import MEGABYTE
from featureyard.operators.joins import with_match, without_match
from featureyard.sources.files import Folder, resolve_arrow_filesystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
# Typical Parquet row group size. A file up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * MEGABYTE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for processing that is much more expensive than the scan.

    Tables with only a few small files are repartitioned to avoid leaving most cores idle. Others are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = len(df.inputFiles())
    if 2 * n_files > n_cores:
        return df
    size_bytes = Folder(spark, data_dir).size(f"{name}.parquet")
    n_tasks = min(n_cores, size_bytes // MEGABYTE)
    return (
        df.repartition(n_tasks)
        if 0 < 2 * n_files <= n_tasks and size_bytes <= n_files * _ROW_GROUP_BYTES
        else df
    )


def iter_parquet_files(uri: str) -> Iterator[pa.Table]:
    """Yield each Parquet file in a directory as an Arrow table."""
    filesystem, path = resolve_arrow_filesystem(uri)
    for file_info in filesystem.get_file_info(fs.FileSelector(path)):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=filesystem) as parquet_file:
                yield parquet_file.read(use_threads=False)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per ID, as required by operators whose output references rows by ID.

    Rows with a null ID are dropped. Among duplicates, the row that sorts last by its string columns is kept.
    Checking for duplicates shuffles only the ID column.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return df
    wrapped = df.select(key, F.struct("*").alias("row"))
    string_cols = [F.col("row")[name] for name, dtype in df.dtypes if dtype == "string"]
    max_row = F.max_by("row", F.array(*string_cols, F.to_json("row"))).alias("row")
    deduplicated = (
        with_match(wrapped, duplicate_ids, [key], keys_like=df)
        .groupBy(key)
        .agg(max_row)
    )
    return (
        without_match(wrapped, duplicate_ids, [key], keys_like=df)
        .unionByName(deduplicated)
        .select("row.*")
    )


def bounded_sample(
    docs: DataFrame, max_rows: int, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the texts of up to ``max_rows`` documents, sampled deterministically by a hash of ``doc_id``.

    If given, ``candidates`` (one row per ID) restricts the sample to its IDs, and its other columns are included.
    """
    ids = (
        docs.select("doc_id").distinct()
        if candidates is None
        else with_match(candidates, docs, ["doc_id"])
    )
    sampled_ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    return texts.groupBy(*sampled_ids.columns).agg(F.max("text").alias("text"))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_partitions(total_size: float | None, max_size: int) -> int:
    """Return the number of partitions of at most ``max_size`` needed to hold ``total_size`` (minimum 1)."""
    return max(1, math.ceil((total_size or 0) / max_size))
