"""Iris readings. Flowers are keyed by their four measurements, and the latest reading takes precedence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label
from featureyard.functions.parsing import is_finite

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
READING_ORDER = ("measured_at", "reading_id")
FLOWER_FIELDS = (*MEASUREMENT_COLUMNS, "variety", "reading_id")


def complete_readings(readings: DataFrame) -> DataFrame:
    """Return the readings whose measurements are all finite."""
    return readings.filter(_first_missing_measurement().isNull()).select(
        *FLOWER_FIELDS, "measured_at"
    )


def incomplete_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated incomplete readings, with ``missing`` naming the first null or non-finite measurement."""
    return (
        readings.select("reading_id", _first_missing_measurement().alias("missing"))
        .dropna()
        .distinct()
    )


def _first_missing_measurement() -> Column:
    return first_matching_label(
        {name: ~is_finite(F.col(name)) for name in MEASUREMENT_COLUMNS}
    )
