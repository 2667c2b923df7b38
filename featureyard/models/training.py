"""Helpers that prepare training data for the MLlib models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

# Tree training runs one Spark job per level, so use few tasks for small datasets and fixed-size tasks for large ones.
_SMALL_SET_TASKS = 8
_MAX_ROWS_PER_TASK = 100_000


def with_feature_vector(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble ``input_cols`` into the MLlib vector column ``features``."""
    return VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(
        df
    )


def repartition_for_training(
    df: DataFrame, key: str, num_rows: int, min_rows_per_task: int = 10_000
) -> DataFrame:
    """Deterministically repartition and sort ``df``, which has ``num_rows`` rows, by its unique ``key``.

    MLlib samples per partition, so a seed only reproduces a model given the same partitioning and row order.
    """
    small_set_tasks = min(math.ceil(num_rows / min_rows_per_task), _SMALL_SET_TASKS)
    num_partitions = max(small_set_tasks, math.ceil(num_rows / _MAX_ROWS_PER_TASK), 1)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
