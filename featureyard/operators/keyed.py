"""Key-based deduplication and upserts.

The latest rows are selected with aggregates rather than window functions. Thanks to map-side partial aggregation,
a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.operators.joins import lookup, with_match, without_match


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union all tables, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest.select(
        *[name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def latest_groups_by_version(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """For each key, return all rows with the highest ``version_col`` value."""
    return with_match(
        df,
        df.groupBy(*keys).agg(F.max(version_col).alias(version_col)),
        [*keys, version_col],
    )


def latest_groups_by_table(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """For each key, return all of its rows from the last table that contains it."""
    if len(tables) == 1:
        return tables[0]
    versioned = union_tables(
        [
            table.withColumn("_update", F.lit(version))
            for version, table in enumerate(tables)
        ]
    )
    return latest_groups_by_version(versioned, keys, "_update").drop("_update")


def filter_newer_rows(
    updates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return the updates that have a new key or are newer than every existing row for their key.

    ``existing`` is first filtered to the keys in ``updates``, so a small batch does not shuffle a large table.
    ``keys_like`` is passed to ``lookup``.
    """
    sort_key = F.struct(*order_by)
    matched = with_match(existing.filter(F.col(order_by[0]).isNotNull()), updates, keys)
    high_water_marks = matched.groupBy(*keys).agg(F.max(sort_key).alias("_reached"))
    is_newer = F.col("_reached").isNull() | (sort_key > F.col("_reached"))
    return (
        lookup(updates, high_water_marks, keys, keys_like)
        .filter(is_newer)
        .drop("_reached")
    )


def upsert_changelog(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changelog for upserting ``updates``: ``sign`` is 1 for added rows and -1 for the rows they replace."""
    additions = latest_per_key(updates, keys, updates.columns).withColumn(
        "sign", F.lit(1)
    )
    changes = additions.unionByName(
        with_match(existing, updates, keys).withColumn("sign", F.lit(-1))
    )
    return (
        changes.groupBy(*updates.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )


def upsert_groups(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all existing rows for each key present in ``updates``."""
    return without_match(existing, updates, keys, keys_like=existing).unionByName(
        updates
    )
