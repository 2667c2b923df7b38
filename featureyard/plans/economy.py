"""Macroeconomic time series used to enrich sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.functions.parsing import is_finite
from featureyard.operators.timeseries import monthly_series

SERIES = ("gdp", "unemployment", "interest_rate")


def monthly_grid(macro_series: DataFrame) -> DataFrame:
    """Resample every series to monthly frequency, ignoring observations without a date or a finite value."""
    valid_df = macro_series.filter(
        F.col("obs_date").isNotNull() & is_finite(F.col("obs_value"))
    )
    return monthly_series(valid_df, ["series_name"], "obs_date", F.col("obs_value"))


def economy_by_month(macro_series: DataFrame) -> DataFrame:
    """Pivot to one row per ``month_start`` with a column for each of ``SERIES``."""
    monthly_df = monthly_grid(macro_series.filter(F.col("series_name").isin(*SERIES)))
    pivot_cols = [
        F.max(F.when(F.col("series_name") == name, F.col("month_value"))).alias(name)
        for name in SERIES
    ]
    return monthly_df.groupBy("month_start").agg(*pivot_cols)
