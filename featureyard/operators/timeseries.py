"""Monthly resampling and joins for irregular time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_series(
    df: DataFrame, keys: Sequence[str], date_col: str, value: Column
) -> DataFrame:
    """Resample each series to one row per month, from its first observed month to its last.

    Returns ``month_start``, ``observations``, ``month_value`` and ``month_change``. A month's value is the mean
    of its observations. Missing months are linearly interpolated between observed months, weighted by days.
    The first month's change is 0.

    Observations are aggregated before any window function runs, so each window partition holds at most one
    row per month regardless of the number of observations.
    """
    monthly_means = df.groupBy(*keys, F.trunc(date_col, "month").alias("start")).agg(
        F.count("*").alias("observations"), F.avg(value).alias("level")
    )
    window = Window.partitionBy(*keys).orderBy("start")
    start = F.col("start")
    end = F.col("end")
    level = F.col("level")
    step = F.col("step")
    spans = monthly_means.withColumns(
        {"end": F.lead(start).over(window), "rise": F.lead(level).over(window) - level}
    )

    months_in_span = F.coalesce(_month_index(end) - _month_index(start), F.lit(1))
    month = F.add_months(start, step)
    interpolated = level + F.col("rise") * F.datediff(month, start) / F.datediff(
        end, start
    )
    monthly_df = spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), months_in_span - 1))
    ).select(
        *keys,
        month.alias("month_start"),
        F.when(step == 0, F.col("observations")).otherwise(0).alias("observations"),
        F.when(step == 0, level).otherwise(interpolated).alias("month_value"),
    )
    previous_value = F.lag("month_value").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    return monthly_df.withColumn(
        "month_change", F.coalesce(F.col("month_value") - previous_value, F.lit(0.0))
    )


def _month_index(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def enrich_by_month(
    facts: DataFrame, monthly_df: DataFrame, date_col: str
) -> DataFrame:
    """Left join ``monthly_df``, which has one row per ``month_start``, on the month of ``date_col``.

    Unmatched rows get nulls; there is no fallback to another month.
    """
    # Four-digit years have fewer than 120,000 months, which bounds the broadcast size.
    month_lookup = F.broadcast(
        monthly_df.filter(F.year("month_start").between(1, 9999))
    )
    return facts.join(
        month_lookup, F.trunc(date_col, "month") == F.col("month_start"), "left"
    ).drop("month_start")
