"""Ordinal encoding of column values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

from featureyard.operators.joins import lookup
from featureyard.operators.ordering import number_rows

# A column's value-to-code mapping is broadcast if its estimated size is at most this many bytes.
MAX_BROADCAST_BYTES = 32 * 2**20

_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def ordinal_encode(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Encode each value as its zero-based rank among the column's distinct values. Null and NaN encode as null.

    ``columns`` maps each input column to its output column, which may have the same name. All columns are ranked
    with one scan and one range sort. Low-cardinality columns are then encoded without shuffling ``df``.
    """
    slots = {name: _slot_for_type(df.schema[name].dataType) for name in columns}
    unpivoted = df.select(
        F.inline(F.array(*[_to_typed_slot(name, slot) for name, slot in slots.items()]))
    )
    distinct_values = unpivoted.dropna(how="all", subset=list(_SLOT_TYPES)).distinct()
    ranks = number_rows(
        distinct_values, list(_SLOT_TYPES), "rank", within="column_name"
    )
    row_bytes = 32 + F.coalesce(F.octet_length("text"), F.lit(0))
    mapping_bytes = dict(ranks.groupBy("column_name").agg(F.sum(row_bytes)).collect())

    encoded = df
    for name, output_col in columns.items():
        codes = ranks.filter(F.col("column_name") == name).select(
            F.col(slots[name]).alias(name), (F.col("rank") - 1).alias("_code")
        )
        if mapping_bytes.get(name, 0) <= MAX_BROADCAST_BYTES:
            encoded = lookup(encoded, F.broadcast(codes), [name])
        else:
            encoded = lookup(encoded, codes, [name], keys_like=df)
        encoded = encoded.withColumn(output_col, F.col("_code")).drop("_code")
    return encoded


def _slot_for_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    return "real" if isinstance(data_type, FractionalType) else "text"


def _to_typed_slot(name: str, slot: str) -> Column:
    """Put a value in the struct field for its type, so all types share one table and keep their sort order."""
    fields = [
        (F.col(name) if field == slot else F.lit(None)).cast(dtype).alias(field)
        for field, dtype in _SLOT_TYPES.items()
    ]
    return F.struct(F.lit(name).alias("column_name"), *fields)
