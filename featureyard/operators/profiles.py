"""Data profiling: column statistics, distributions and counts of rows removed by cleaning rules."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType

from featureyard.operators.ordering import running_total
from featureyard.session import checkpoint, create_local_df

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``count`` of each non-null value."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).count()


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column's kind and its null and non-null counts.

    Numeric columns also get the mean, standard deviation, min, max and exact quartiles. NaN counts as null.
    All statistics derive from value counts computed in a single scan. Quartiles use a distributed
    running total, because ``percentile`` would collect a column's values in one task.
    """
    kinds = {field.name: _kind(field.dataType) for field in df.schema}
    values_df = df.select(
        *[_profiled_value(name, kind).alias(name) for name, kind in kinds.items()]
    )
    counts = checkpoint(
        values_df.unpivot([], list(kinds), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )

    value = F.col("value")
    count = F.col("count")
    non_null_count = F.col("filled_count")
    non_null_agg = F.sum(F.when(value.isNotNull(), count))
    totals = counts.groupBy("column_name").agg(
        non_null_agg.alias("filled_count"),
        F.sum(F.when(value.isNull(), count)).alias("null_count"),
        (F.sum(value * count) / non_null_agg).alias("mean"),
    )
    numeric_cols = [name for name, kind in kinds.items() if kind == "number"]
    numeric_counts = counts.filter(
        value.isNotNull() & F.col("column_name").isin(numeric_cols)
    )
    cumulative_counts = running_total(
        numeric_counts, ["value"], "count", "reached", within="column_name"
    )
    # Both broadcast tables have one row per column of the input.
    numeric_stats = (
        cumulative_counts.join(F.broadcast(totals), "column_name")
        .groupBy("column_name")
        .agg(
            F.max("mean").alias("mean_value"),
            F.sqrt(
                F.try_divide(
                    F.sum(count * (value - F.col("mean")) ** 2),
                    F.max(non_null_count) - 1,
                )
            ).alias("std_value"),
            F.min(value).alias("min_value"),
            *[
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
    kinds_df = create_local_df(
        df.sparkSession, kinds.items(), "column_name string, kind string"
    )
    column_counts = (
        kinds_df.join(F.broadcast(totals), "column_name", "left").drop("mean").fillna(0)
    )
    return column_counts.join(F.broadcast(numeric_stats), "column_name", "left")


def _kind(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "date" if isinstance(data_type, DateType) else "text"


def _profiled_value(name: str, kind: str) -> Column:
    """Cast numeric columns to double, with NaN as null. For other kinds, map every non-null value to 0."""
    if kind == "number":
        return F.nanvl(F.col(name).cast("double"), F.lit(None))
    return F.when(F.col(name).isNotNull(), 0.0)


def _interpolate_quantile(quantile: float) -> Column:
    """Interpolate linearly between the two sorted values around position ``quantile * (n - 1)``."""
    position = quantile * (F.col("filled_count") - 1)
    lower = F.min(F.when(F.col("reached") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("reached") > F.ceil(position), F.col("value")))
    return F.when(upper == lower, lower).otherwise(
        lower + (upper - lower) * F.max(position - F.floor(position))
    )


def approximate_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles, per group and column.

    The quartiles have a relative rank error of at most ``1/accuracy``. They come from mergeable sketches,
    so this takes one scan and no sort.
    """
    unpivoted = df.unpivot(list(keys), list(columns), "column_name", "value")
    summary = unpivoted.groupBy(*keys, "column_name").agg(
        F.count("value").alias("filled_count"),
        F.min("value").alias("min_value"),
        F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
            "quartiles"
        ),
        F.max("value").alias("max_value"),
    )
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return summary.select(
        *keys, "column_name", "filled_count", "min_value", *quartiles, "max_value"
    )


def approximate_distinct(value: Column) -> Column:
    """Return an aggregate that estimates the distinct count to about 1 percent, and is exact up to 16,384 values.

    A theta sketch depends only on the set of values, so duplicates and partitioning never affect the estimate.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, 14))


def distribution(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Compute an equal-width histogram and the Gaussian kernel density at each bin's midpoint.

    The bandwidth follows Scott's rule. The result is empty if there are fewer than two distinct values.
    """
    counts = checkpoint(value_counts(df, column))
    value = F.col(column)
    count = F.col("count")
    bin_no = F.col("bin_no")
    n, lo, hi, mean = counts.agg(
        F.sum(count), F.min(value), F.max(value), F.sum(value * count) / F.sum(count)
    ).first()
    if lo == hi:
        schema = (
            "bin_no int, bin_start double, bin_end double, count bigint, density double"
        )
        return create_local_df(df.sparkSession, [], schema)
    (sum_of_squares,) = counts.agg(F.sum(count * (value - mean) ** 2)).first()
    bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2

    def bin_edge(position: Column) -> Column:
        return lo + position * (hi - lo) / bins

    assigned_bin = F.least(F.floor(bins * (value - lo) / (hi - lo)), F.lit(bins - 1))
    kernel = F.exp(-0.5 * ((bin_edge(bin_no + 0.5) - value) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(math.tau)
    )
    per_bin = (
        counts.withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .groupBy(bin_no)
        .agg(
            F.sum(F.when(assigned_bin == bin_no, count).otherwise(0)).alias("count"),
            (F.sum(count * kernel) / n).alias("density"),
        )
    )
    return per_bin.select(
        bin_no,
        bin_edge(bin_no).alias("bin_start"),
        bin_edge(bin_no + 1).alias("bin_end"),
        count,
        "density",
    )


def audit_rules(df: DataFrame, failed_rule_col: str, rules: Sequence[str]) -> DataFrame:
    """Report the rows removed, rows remaining and cumulative integer percentage removed for each rule in order."""
    failure_counts = F.array(
        *[F.count_if(F.col(failed_rule_col) == rule) for rule in rules]
    )
    totals = df.agg(F.count("*").alias("rows"), failure_counts.alias("charged"))
    rule_no = F.col("pos") + 1
    cumulative_removed = F.aggregate(
        F.slice("charged", 1, rule_no), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        totals.select("*", F.posexplode(F.lit(list(rules))))
        .withColumn("lost", cumulative_removed)
        .select(
            rule_no.alias("rule_no"),
            F.col("col").alias("rule_name"),
            F.element_at("charged", rule_no).alias("removed"),
            (F.col("rows") - F.col("lost")).alias("remaining"),
            F.expr("100 * lost div greatest(rows, 1)")
            .cast("int")
            .alias("percent_removed"),
        )
    )
