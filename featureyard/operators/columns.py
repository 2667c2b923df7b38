"""Column projection, casting and scaling. None of these operators triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureyard.functions.choices import all_matching_labels
from featureyard.functions.scaling import Bounds

# Packed strings are joined by the separator, with both special characters escaped. A lone escape encodes null.
_SEPARATOR, _ESCAPE = "\x1f", "\x1b"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", _SEPARATOR: f"{_ESCAPE}s"}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema`` in order. Missing columns are null and extra columns are dropped."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (F.col(field.name) if field.name in existing_cols else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once per row no matter how often it is used downstream.

    The optimizer inlines a projection into every filter that references it, which repeats expensive parsing.
    A generator that yields exactly one row acts as an optimizer barrier.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


def split_codegen_method(df: DataFrame) -> DataFrame:
    """Make whole-stage codegen start a new method for downstream operators, leaving the rows unchanged.

    The JVM does not JIT-compile methods over 8,000 bytes. A long chain of parsing, joining and scaling exceeds that
    limit and runs several times slower. Spark starts a new method at an operator that uses all its input columns.
    """
    return with_computed_columns(df, {name: F.col(name) for name in df.columns})


def pack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack string columns into one delimited column that ``unpack_texts`` restores losslessly.

    Spark's row format adds 8 bytes plus padding per column, which is more than the size of most short strings.
    """

    def escape(value: Column) -> Column:
        for char, escaped in _ESCAPE_SEQUENCES.items():
            value = F.replace(value, F.lit(char), F.lit(escaped))
        return F.coalesce(value, F.lit(_ESCAPE))

    return df.withColumn(
        "_texts", F.concat_ws(_SEPARATOR, *[escape(F.col(name)) for name in columns])
    ).drop(*columns)


def unpack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by ``pack_texts``."""

    def unescape(value: Column) -> Column:
        for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
            value = F.replace(value, F.lit(escaped), F.lit(char))
        return value

    split_df = df.withColumn("_texts", F.split("_texts", _SEPARATOR))
    unpacked = {
        name: unescape(F.nullif(F.col("_texts")[i], F.lit(_ESCAPE)))
        for i, name in enumerate(columns)
    }
    return split_df.withColumns(unpacked).drop("_texts")


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Replace nulls with defaults. Unlike ``fillna``, this skips the NaN check, keeping the generated code short."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()}
    )


def parse_text_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace string columns with their parsed values, listing the columns that failed to parse in ``rejected``."""
    parsed = df.withColumns(
        {f"_typed_{name}": parse(F.col(name)) for name, parse in parsers.items()}
    )
    failures = {
        name: F.col(name).isNotNull() & F.col(f"_typed_{name}").isNull()
        for name in parsers
    }
    return parsed.select(
        *[
            F.col(f"_typed_{name}").alias(name) if name in parsers else name
            for name in df.columns
        ],
        all_matching_labels(failures).alias("rejected"),
    )


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return sum((F.col(name).isNull().cast("int") for name in columns), F.lit(0))


def scale_columns(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Scale and clip the columns of ``df`` that have an entry in ``bounds``."""
    return df.withColumns(
        {name: bounds[name].scale(F.col(name)) for name in df.columns if name in bounds}
    )


def unscale_columns(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Invert ``scale_columns``. Clipped values map to the bound they were clipped to."""
    return df.withColumns(
        {
            name: bounds[name].unscale(F.col(name))
            for name in df.columns
            if name in bounds
        }
    )
