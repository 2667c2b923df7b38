"""Column expressions for conditional labels, value mapping and deterministic sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match. Null conditions are treated as false."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()]
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )


def recode(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small static mapping, returning null for unmapped values."""
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]), value
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in ``[0, 1)`` by hashing the seed and keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
