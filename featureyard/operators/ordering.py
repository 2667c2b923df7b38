"""Row numbers, running totals and top-N rankings that never move a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureyard.session import checkpoint, create_local_df

# Row limit for the broadcast offset table, which has one row per partition and group.
MAX_OFFSETS = 1_000_000


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, within: str | None = None
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, which must be unique.

    Rows are range-partitioned and sorted, then offset by the row count of the preceding partitions.
    ``within`` names a low-cardinality string column, such as the split, whose groups are numbered separately.
    """
    ranges = checkpoint(
        _ranges(df, order_by, within).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    return _with_row_numbers(ranges, df.columns, name)


def renumber_rows(df: DataFrame, name: str) -> DataFrame:
    """Renumber filtered ``number_rows`` output from 1, preserving its order without another sort.

    The checkpointed range partitioning must be intact, so only filters, projections and broadcast joins
    may be applied in between.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_group": F.lit(""),
        "_place": F.monotonically_increasing_id(),
    }
    return _with_row_numbers(df.withColumns(position_cols), df.columns, name)


def _with_row_numbers(
    ranges: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    offset_df = _with_offsets(ranges, size=F.count("*"), origin=F.min("_place") - 1)
    return offset_df.select(*columns, (F.col("_place") + F.col("_offset")).alias(name))


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    name: str,
    within: str | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column ``value_col``, partitioned as in ``number_rows``."""
    ranges = checkpoint(_ranges(df, order_by, within))
    window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_df = _with_offsets(ranges, size=F.sum(value_col), origin=F.lit(0))
    return offset_df.select(
        *df.columns, (F.sum(value_col).over(window) + F.col("_offset")).alias(name)
    )


def _ranges(df: DataFrame, order_by: Sequence[str], within: str | None) -> DataFrame:
    sort_cols = [within, *order_by] if within else order_by
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumns(
        {
            "_range": F.spark_partition_id(),
            "_group": F.col(within) if within else F.lit(""),
        }
    )


def _with_offsets(ranges: DataFrame, size: Column, origin: Column) -> DataFrame:
    """Add ``_offset``: the group's total ``size`` in preceding partitions, minus this partition's ``origin``."""
    partition_stats = (
        ranges.groupBy("_group", "_range").agg(size, origin).take(MAX_OFFSETS + 1)
    )
    if len(partition_stats) > MAX_OFFSETS:
        raise ValueError(
            "Too many groups to number by ranges; use a window for many small groups"
        )
    offsets, group_totals = [], {}
    for group, partition_id, partition_size, partition_origin in sorted(
        partition_stats
    ):
        preceding_total = group_totals.get(group, 0)
        offsets.append((group, partition_id, preceding_total - partition_origin))
        group_totals[group] = preceding_total + partition_size
    offset_lookup = create_local_df(
        ranges.sparkSession, offsets, "_group string, _range int, _offset bigint"
    )
    return ranges.join(F.broadcast(offset_lookup), ["_group", "_range"])


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a skewed group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_categories(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values with their rank (``place``) and ``count``. Smaller values win ties."""
    top_counts = df.groupBy(column).count().orderBy(F.desc("count"), column).limit(n)
    ranking = top_counts.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("count"), column, "count"))).alias(
            "all"
        )
    )
    return ranking.select(F.posexplode("all")).select(
        f"col.{column}", (F.col("pos") + 1).alias("place"), "col.count"
    )
