"""Integer quantisation of embeddings for exact inner products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.llm.arrays import flatten, sizes_to_parent_indices, ranges
from featureyard.llm.tables import deduplicate_by_id

# Tasks clamp scores to this magnitude. A saturated score is an error only if it appears in a result.
SCORE_LIMIT = 2**63 - 1


def quantise(vectors: DataFrame, scale: int, *required_cols: str) -> DataFrame:
    """Return ``vec_id``, ``required_cols`` and ``components``: ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Components remain doubles, which represent the floored value exactly at any magnitude. Rows are dropped if the
    vector is null, a component is null or non-finite, or a required column is null. Duplicate and null ids in the
    remaining rows are handled by ``deduplicate_by_id``. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = (
        vectors.select("vec_id", *required_cols, "embedding").dropna().filter(is_finite)
    )

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    components = F.transform("embedding", quantise_component).alias("components")
    return deduplicate_by_id(valid_vectors, "vec_id").select(
        F.col("vec_id").cast("bigint"), *required_cols, components
    )


def component_matrix(table: pa.Table) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padding shorter vectors."""
    components, sizes = flatten(table["components"].combine_chunks())
    matrix = np.zeros((len(sizes), sizes.max(initial=1)))
    matrix[sizes_to_parent_indices(sizes), ranges(0, sizes)] = components.to_numpy()
    return matrix


def checked_score(score: Column) -> Column:
    overflow_error = F.raise_error(
        F.lit(
            "An inner product in the result does not fit in 64 bits; use a smaller scale"
        )
    )
    return F.when(F.abs(score) < SCORE_LIMIT, score).otherwise(overflow_error)
