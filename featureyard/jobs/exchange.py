"""Helpers for reading and exporting job inputs as delimited files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.operators.columns import pack_texts, unpack_texts
from featureyard.operators.keyed import union_tables
from featureyard.session import run_concurrently, repartition_if_needed
from featureyard.sources.deliveries import read_by_header
from featureyard.sources.economy_files import SeriesFiles, read_series_file
from featureyard.sources.layouts import SEMICOLON_DELIMITED, Delimited
from featureyard.sources.records import POSITION_COLUMNS
from featureyard.sources.sale_files import read_sale_files
from featureyard.sources.stored import StoredTable
from featureyard.sources.tables import SALE_FIELDS, SCHEMAS, read_table
from featureyard.workspace import Workspace


def export_table(
    workspace: Workspace,
    data_dir: str,
    name: str,
    layout: Delimited,
    where: Column | str = "true",
) -> StoredTable:
    """Export the input table rows matching ``where`` to the workspace in the source file format."""
    table = workspace.table(f"{name}_csv", layout=layout)
    table.publish(
        repartition_if_needed(read_table(workspace.spark, data_dir, name).filter(where))
    )
    return table


def read_source_files(
    workspace: Workspace,
    data_dir: str,
    name: str,
    layout: Delimited,
    path: str | None,
    where: Column | str = "true",
) -> DataFrame:
    """Read table ``name`` from ``path``, matching columns by header. Defaults to the output of ``export_table``."""
    path = path or export_table(workspace, data_dir, name, layout, where).paths()[0]
    return read_by_header(workspace.spark, path, layout, [SCHEMAS[name]]).drop(
        *POSITION_COLUMNS
    )


def read_sales_source_files(
    workspace: Workspace, data_dir: str, path: str | None
) -> DataFrame:
    """Read the sales files at ``path``. Defaults to an export of the raw sales, which needs no file validation."""
    if path:
        return read_sale_files(workspace.spark, path)
    return export_table(workspace, data_dir, "raw_sales", SEMICOLON_DELIMITED).read()


def export_scraper_files(workspace: Workspace, data_dir: str) -> str:
    """Export the raw sales in the scraper output format and return the directory. Paths sort in file and row order."""
    run_id = F.format_string("%010d", F.col("file_no").cast("bigint") + 2**31)
    sales_df = read_table(workspace.spark, data_dir, "raw_sales").withColumn(
        "run", run_id
    )
    packed_df = pack_texts(sales_df, SALE_FIELDS)
    sorted_df = packed_df.repartitionByRange("run", "row_id").sortWithinPartitions(
        "run", "row_id"
    )
    table = workspace.table(
        "scraper_files", layout=replace(SEMICOLON_DELIMITED, partition_by=("run",))
    )
    table.publish(unpack_texts(sorted_df, SALE_FIELDS).select(*SALE_FIELDS, "run"))
    return table.paths()[0]


def read_series_files(
    workspace: Workspace, data_dir: str, files: SeriesFiles
) -> DataFrame:
    """Read and union observations from one file per series. Series without a file are exported from ``data_dir``."""

    def read_series(name: str, path: str) -> DataFrame:
        if not path:
            series_df = read_table(workspace.spark, data_dir, "macro_series").filter(
                F.col("series_name") == name
            )
            export_df = series_df.drop("series_name").toDF("date", "value", "change")
            table = workspace.table(f"{name}_csv", layout=SEMICOLON_DELIMITED)
            table.publish(
                export_df.drop("change") if name == "interest_rate" else export_df
            )
            (path,) = table.paths()
        return read_series_file(workspace.spark, name, path)

    return union_tables(
        run_concurrently(
            workspace.spark,
            [partial(read_series, *series) for series in files.by_series().items()],
        )
    )
