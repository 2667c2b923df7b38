"""Read economic series from semicolon-delimited files, one file per series."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.sources.deliveries import read_by_header
from featureyard.sources.layouts import SEMICOLON_DELIMITED

_SCHEMAS = ("date string, value string", "date string, value string, change string")


class SeriesFiles(NamedTuple):
    """The file path for each series, or an empty string if none is provided."""

    gdp_csv: str = ""
    unemployment_csv: str = ""
    interest_rate_csv: str = ""

    def by_series(self) -> dict[str, str]:
        return {
            field.removesuffix("_csv"): path for field, path in self._asdict().items()
        }


def read_series_file(spark: SparkSession, series_name: str, path: str) -> DataFrame:
    """Read observations from a ``date;value`` or ``date;value;change`` file. ``change`` is recomputed downstream."""
    return read_by_header(spark, path, SEMICOLON_DELIMITED, _SCHEMAS).select(
        F.lit(series_name).alias("series_name"),
        F.col("date").try_cast("date").alias("obs_date"),
        F.col("value").try_cast("double").alias("obs_value"),
    )
