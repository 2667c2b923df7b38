"""Skew-resistant joins between a large table and a lookup table.

When the lookup table is small enough, Spark broadcasts it and hot keys do not matter. For larger tables, skew is
mitigated in two ways.

Salting: a caller that expects hot keys passes ``keys_like``, a table that is cheap to scan and has a key distribution
similar to that of ``rows``. Rows with its most frequent keys are spread across many salt values, and their lookup
rows are replicated for each salt. A poor estimate costs time but cannot change the result.

Adaptive query execution (AQE): Spark splits any remaining skewed partitions, but only if both sides come directly from
a shuffle, which a table just aggregated by the join key does not. Comparing keys with ``<=>`` makes Spark partition
on derived expressions, forcing a shuffle on both sides. It also means that null keys match each other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more than this fraction of the rows are salted, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10
# Salts hash to arbitrary partitions, so balancing the load requires more salts than partitions.
_SALTS_PER_PARTITION = 4
_MIN_SALTS = 256
_HOT_KEY_CACHE_SIZE = 256

_hot_key_cache: dict[int, list[int]] = {}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``table``, which must have one row per key. Unmatched rows get nulls."""
    return _join(rows, table, keys, "left", keys_like)


def with_match(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``table`` (left semi join)."""
    return _join(rows, table.select(*keys).distinct(), keys, "left_semi", keys_like)


def without_match(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key does not exist in ``table`` (left anti join)."""
    return _join(rows, table.select(*keys).distinct(), keys, "left_anti", keys_like)


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    keys_like: DataFrame | None,
) -> DataFrame:
    if keys_like is not None and not _is_broadcastable(table):
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(rows.schema[name].dataType) for name in keys]
        )
        if hot_keys := _find_hot_keys(keys_like.select(key_hash.alias("key"))):
            rows, table = _salt_hot_keys(rows, table, key_hash.isin(hot_keys))
            keys = [*keys, "_lane"]
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        "_lane", *key_aliases.values()
    )


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is available and within the auto-broadcast threshold."""
    spark = table.sparkSession
    (plan,) = spark.sql("EXPLAIN COST SELECT * FROM {table}", table=table).collect()[0]
    estimate = plan.partition("Statistics(sizeInBytes=")[2]
    return _parse_byte_size(estimate) <= _parse_byte_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )


def _parse_byte_size(size: str) -> float:
    """Parse a leading size such as ``1.5 MiB``, ``256k`` or ``-1`` into bytes. Return NaN if there is none."""
    match = re.match(r"(-?\d+(?:\.\d+)?(?:e\+?\d+)?) ?([kmgtpe]?)", size.lower())
    return float(match[1]) * 1024 ** "bkmgtpe".index(match[2]) if match else math.nan


def _find_hot_keys(keys: DataFrame) -> list[int]:
    """Find the frequent values of ``key`` by sampling. Results are cached by query plan to avoid resampling."""
    plan_hash = keys.semanticHash()
    if (hot_keys := _hot_key_cache.get(plan_hash)) is None:
        counts = keys.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
        top_counts = dict(
            counts.orderBy(F.desc("count")).take(round(1 / HOT_KEY_FRACTION) + 1)
        )
        threshold = max(HOT_KEY_FRACTION * top_counts.pop(None, 0), _MIN_SAMPLE_COUNT)
        if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        hot_keys = _hot_key_cache[plan_hash] = [
            key for key, count in top_counts.items() if count > threshold
        ]
    return hot_keys


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``_lane`` to both sides, replicating each hot key's lookup row for every salt.

    A row's salt is derived from its partition id. This reads no extra columns, spreads out exact duplicates, and
    is stable across task retries.
    """
    num_salts = max(
        _SALTS_PER_PARTITION
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MIN_SALTS,
    )
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return rows.withColumn("_lane", row_salt), table.withColumn("_lane", all_salts)
