"""Synthetic data matching the input table schemas, for testing a deployment before real data is available."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.functions.choices import recode, uniform
from featureyard.operators.columns import conform_to_schema
from featureyard.sources.tables import SCHEMAS

# Inclusive integer range from which each passenger column is sampled.
PASSENGER_RANGES = {
    "survived": (0, 1),
    "pclass": (1, 3),
    "sex": (0, 1),
    "age": (0, 100),
    "sibsp": (0, 10),
    "parch": (0, 10),
    "fare": (0, 1000),
    "embarked": (0, 2),
}
# Range of each measurement per iris variety.
FLOWER_RANGES = {
    "Setosa": {
        "sepal_length": (4.5, 6.0),
        "sepal_width": (2.3, 4.5),
        "petal_length": (1.2, 2.0),
        "petal_width": (0.3, 0.7),
    },
    "Versicolor": {
        "sepal_length": (4.5, 7.5),
        "sepal_width": (2.1, 3.5),
        "petal_length": (3.1, 5.5),
        "petal_width": (1.0, 1.8),
    },
    "Virginica": {
        "sepal_length": (5.5, 8.0),
        "sepal_width": (2.2, 3.8),
        "petal_length": (4.5, 7.0),
        "petal_width": (1.4, 2.5),
    },
}


def generate_passengers(spark: SparkSession, ids: range, seed: int = 0) -> DataFrame:
    """Generate passengers with independently sampled columns, so the label is pure noise."""
    random_columns = {
        name: F.floor(lo + _random_uniform(seed, name) * (hi - lo + 1))
        for name, (lo, hi) in PASSENGER_RANGES.items()
    }
    df = spark.range(ids.start, ids.stop, ids.step).withColumns(
        {**random_columns, "passenger_id": F.col("id")}
    )
    return conform_to_schema(df, SCHEMAS["passengers"])


def generate_flowers(
    spark: SparkSession, ids: range, measured_at: datetime, seed: int = 0
) -> DataFrame:
    """Generate daily readings, each with a uniformly sampled variety and measurements in that variety's ranges."""
    variety = recode(
        (_random_uniform(seed, "variety") * len(FLOWER_RANGES)).cast("int"),
        dict(enumerate(FLOWER_RANGES)),
    )

    def sample_measurement(name: str) -> Column:
        bounds = recode(
            variety,
            {
                variety_name: list(ranges[name])
                for variety_name, ranges in FLOWER_RANGES.items()
            },
        )
        return bounds[0] + _random_uniform(seed, name) * (bounds[1] - bounds[0])

    df = spark.range(ids.start, ids.stop, ids.step).withColumns(
        {
            "reading_id": F.col("id"),
            "measured_at": F.lit(measured_at.isoformat()),
            "feed": F.lit("daily"),
            "variety": variety,
            **{name: sample_measurement(name) for name in FLOWER_RANGES["Setosa"]},
        }
    )
    return conform_to_schema(df, SCHEMAS["flowers"])


def _random_uniform(seed: int, name: str) -> Column:
    return uniform(seed, "id", F.lit(name))
