"""Arrow batch helpers for the few transformations that have no built-in Spark function and must run in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def convert_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    convert: Callable[..., pa.Array | list],
    *,
    setup: Callable[[], object] | None = None,
    rows_per_call: int = 1024,
) -> DataFrame:
    """Replace ``input_cols`` with a single column, declared in ``output_ddl`` as ``"name type"``.

    ``convert`` receives one Arrow array per input, with at most ``rows_per_call`` rows, and returns one value per row.
    ``setup`` runs once per task, e.g. to load a vocabulary or model, and its result is passed as the first argument.
    Unlike a UDF, this step is never inlined into a downstream filter and evaluated twice.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    names = schema.names
    result_type = to_arrow_schema(schema).field(-1).type

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        setup_args = [setup()] if setup else []
        for batch in batches:
            for offset in range(0, batch.num_rows, rows_per_call):
                chunk = batch.slice(offset, rows_per_call)
                result = pa.array(
                    convert(*setup_args, *[chunk[name] for name in input_cols]),
                    result_type,
                )
                yield pa.RecordBatch.from_arrays(
                    [*[chunk[name] for name in names[:-1]], result], names
                )

    return df.mapInArrow(convert_batches, schema)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(-1, width)


def to_list_array(size: int, values: pa.Array) -> pa.Array:
    """Group consecutive values into lists of length ``size`` without copying them."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, size, dtype=np.int32), values
    )
