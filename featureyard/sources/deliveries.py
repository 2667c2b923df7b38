"""Read external delimited files of any size in parallel, resolving columns by header name."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureyard.operators.keyed import union_tables
from featureyard.session import create_local_df
from featureyard.sources.layouts import Delimited
from featureyard.sources.records import (
    POSITION_COLUMNS,
    has_text,
    has_unclosed_quote,
    read_records,
)

# Known headers are far shorter than this, so a first line this long is invalid and safe to truncate.
_MAX_HEADER_CHARS = 2000


class UnknownLayout(ValueError):
    """Input files have an unrecognised header or inconsistent columns."""


def inspect_files(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Return each non-blank ``file``, its ``header`` and whether any value has ``line_breaks``, without sorting."""
    line = F.rtrim("value", F.lit("\r"))
    lines = (
        spark.read.text(path, lineSep="\n")
        .filter(has_text(F.col("value")))
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            (has_unclosed_quote(line, sep) | line.contains("\r")).alias("is_broken"),
        )
    )
    # collect_set makes Spark use hash aggregation. The string aggregate alone would trigger a sort.
    return lines.groupBy("file").agg(
        F.min_by("value", "place").substr(1, _MAX_HEADER_CHARS).alias("header"),
        F.array_max(F.collect_set("is_broken")).alias("line_breaks"),
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    layout: Delimited,
    schemas: Sequence[str],
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a file, directory or glob using the schema that matches its headers, and add ``POSITION_COLUMNS``.

    Matching ignores column order and case, and accepts ``aliases`` for column names. A missing, unknown or duplicate
    column raises ``UnknownLayout``. If no file has a header, return an empty DataFrame with the first schema.
    """
    file_groups = defaultdict(list)
    for file, header, is_multiline in sorted(
        inspect_files(spark, path, layout.sep).collect()
    ):
        file_groups[
            _parse_header(header, layout.sep, aliases or {}), is_multiline
        ].append(unquote(file))
    if not file_groups:
        return create_local_df(
            spark, [], f"{schemas[0]}, _file string, _block bigint, _line bigint"
        )

    known_schemas = {
        tuple(sorted(schema.names)): schema
        for schema in map(StructType.fromDDL, schemas)
    }
    file_by_columns = {
        tuple(sorted(columns)): files[0] for (columns, _), files in file_groups.items()
    }
    for columns, file in file_by_columns.items():
        if columns not in known_schemas:
            raise UnknownLayout(
                f"{file} has the columns {columns}; expected one of {list(known_schemas)}"
            )
    if len(file_by_columns) > 1:
        raise UnknownLayout(
            f"These files have different columns: {', '.join(file_by_columns.values())}"
        )

    (schema,) = (known_schemas[columns] for columns in file_by_columns)
    dfs = [
        _read_file_group(
            spark,
            files,
            layout,
            StructType([schema[name] for name in columns]),
            is_multiline,
        )
        for (columns, is_multiline), files in file_groups.items()
    ]
    return union_tables(dfs).select(*schema.names, *POSITION_COLUMNS)


def _parse_header(header: str, sep: str, aliases: Mapping[str, str]) -> tuple[str, ...]:
    column_by_alias = {alias.casefold(): name for alias, name in aliases.items()}
    (fields,) = csv.reader([header.replace("\r", " ")], delimiter=sep)
    return tuple(
        column_by_alias.get(field, field)
        for field in (field.strip().casefold() for field in fields)
    )


def _read_file_group(
    spark: SparkSession,
    files: Sequence[str],
    layout: Delimited,
    schema: StructType,
    is_multiline: bool,
) -> DataFrame:
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    if is_multiline:
        records = read_records(spark, paths, layout.sep)
        # Wrapping the parse in a generator stops Spark from duplicating it in downstream filters.
        return records.select(
            F.inline(F.array(layout.parse(F.col("record"), schema))), *POSITION_COLUMNS
        )
    positions = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return (
        replace(layout, line_breaks=False)
        .read(spark, paths, schema)
        .withColumns(dict(zip(POSITION_COLUMNS, positions)))
    )
