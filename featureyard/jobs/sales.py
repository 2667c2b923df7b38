"""Jobs that read, merge, refresh and clean the raw sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.jobs.crawl import (
    get_discovered_links,
    get_links_table,
    load_link_shard,
    load_raw_sales,
)
from featureyard.jobs.exchange import export_table
from featureyard.operators.columns import conform_to_schema
from featureyard.operators.joins import without_match
from featureyard.operators.keyed import filter_newer_rows
from featureyard.operators.ordering import number_rows
from featureyard.plans import listings, sales, search
from featureyard.plans.listings import ListingMarkup
from featureyard.plans.pages import FETCH_ORDER
from featureyard.plans.search import SearchMarkup
from featureyard.session import checkpoint, run_concurrently, repartition_if_needed
from featureyard.sources.layouts import SEMICOLON_DELIMITED, Delimited
from featureyard.sources.sale_files import (
    MERGED_FIELDS,
    MERGED_SORT_COLUMNS,
    read_merged_sale_files,
    read_sale_files,
)
from featureyard.sources.stored import StoredTable
from featureyard.sources.tables import SALE_FIELDS, read_table
from featureyard.workspace import Workspace

SALES_TABLE_FIELDS = ("origin", "row_id", *SALE_FIELDS)


def get_sales_table(workspace: Workspace, data_dir: str) -> StoredTable:
    """Return the sales table keyed by listing, initialising it from the raw sales in ``data_dir`` if needed."""
    sales_table = workspace.table("sales", key=["listing_path"])
    if not sales_table.exists():
        raw_df = repartition_if_needed(load_raw_sales(workspace.spark, data_dir))
        sales_table.publish(sales.blanks_to_nulls(sales.ledger_from_stored(raw_df)))
    return sales_table


def load_current_sales(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load the refreshed raw sales from the workspace, falling back to ``data_dir`` if no refresh has run.

    A scraped sale is assigned its ``row_id`` the first time it is read here. IDs are stable and never reused.
    """
    sales_table = workspace.table("sales")
    ids_table = workspace.table("sale_ids")
    if not sales_table.exists():
        return repartition_if_needed(read_table(workspace.spark, data_dir, "raw_sales"))
    if not ids_table.exists():
        max_id_df = load_raw_sales(workspace.spark, data_dir).agg(
            F.max("row_id").alias("row_id")
        )
        ids_table.publish(conform_to_schema(max_id_df, sales.SALE_ID_SCHEMA))
    sales_df = sales_table.read()
    ids_table.add(sales.allocate_row_ids(sales_df, ids_table.read()))
    return sales.with_all_row_ids(sales_df, ids_table.read())


def read_sales_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sales_csv: str | None = None,
) -> DataFrame:
    """Parse semicolon-delimited sales files into typed columns. Invalid fields are null and listed in ``rejected``."""
    path = (
        sales_csv
        or export_table(
            Workspace(spark, work_dir), data_dir, "raw_sales", SEMICOLON_DELIMITED
        ).paths()[0]
    )
    return sales.parse_sales(read_sale_files(spark, path))


def merge_sale_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sale_files: str | None = None,
) -> DataFrame:
    """Merge files from multiple scraper runs into one table with row numbers, dropping embedded header rows.

    ``sale_files`` is a directory or glob of semicolon-delimited files. If omitted, the raw sales table is first
    exported in that format, partitioned by run.
    """
    workspace = Workspace(spark, work_dir)
    if sale_files:
        merged_df = read_merged_sale_files(spark, sale_files, ~sales.is_header())
    else:
        by_run_df = (
            read_table(spark, data_dir, "raw_sales")
            .withColumn("run", F.col("file_no"))
            .hint("rebalance", "run")
        )
        lines_df = workspace.table(
            "sale_files", layout=Delimited(";", partition_by=("run",))
        ).publish(by_run_df)
        merged_df = number_rows(
            lines_df.filter(~sales.is_header()), MERGED_SORT_COLUMNS, "line_no"
        )
    output_table = workspace.table("merged_sales", layout=SEMICOLON_DELIMITED)
    return output_table.publish(merged_df.select(*MERGED_FIELDS))


def resume_bulk_extract(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    shard_no: int | None = None,
    search_markup: SearchMarkup = SearchMarkup(),
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Resume an interrupted bulk extraction by loading sales for saved links that have no stored rows.

    New rows are added in a single write, so each listing is stored atomically and reruns are idempotent.
    ``shard_no`` limits the run to one shard of ``shard_link_list``.
    """
    workspace = Workspace(spark, work_dir)

    def load_links() -> DataFrame:
        if shard_no is not None:
            return load_link_shard(workspace, shard_no)
        links_table = get_links_table(workspace)
        if links_table.exists():
            return links_table.read()
        return links_table.publish(
            get_discovered_links(spark, data_dir, search_markup).toDF("link")
        )

    links_df, sales_table = run_concurrently(
        spark, [load_links, lambda: get_sales_table(workspace, data_dir)]
    )
    pending_df = checkpoint(
        without_match(
            links_df.toDF("listing_path"), sales_table.read(), ["listing_path"]
        )
    )
    sales_table.add(_extract_sale_records(spark, data_dir, pending_df, listing_markup))
    return sales_table.read().select(*SALES_TABLE_FIELDS)


def daily_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    search_markup: SearchMarkup = SearchMarkup(),
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Upsert listings that search results show as sold since the latest stored sale, replacing all their rows.

    A listing keeps its existing rows if its page failed, yields no records or is older than their source page.
    Only refreshed rows are written, and they are committed atomically, so an interrupted run is safe to retry.
    """
    workspace = Workspace(spark, work_dir)
    sales_table = get_sales_table(workspace, data_dir)
    (cutoff,) = (
        sales.sale_dates(sales_table.read())
        .agg(sales.high_water_mark("sold_date"))
        .first()
    )
    results_df = search.parse_results(
        read_table(spark, data_dir, "search_pages"), search_markup
    )
    links_df = checkpoint(search.links_since(results_df, F.lit(cutoff)))
    extracted_df = checkpoint(
        _extract_sale_records(spark, data_dir, links_df, listing_markup)
    )
    updates_df = filter_newer_rows(
        extracted_df, sales_table.read(extracted_df), ["listing_path"], FETCH_ORDER
    )
    _, found_count, refreshed_count = run_concurrently(
        spark,
        [
            lambda: sales_table.add(updates_df),
            links_df.count,
            extracted_df.select("listing_path").distinct().count,
        ],
    )
    workspace.report(
        "daily_sales_refresh",
        cutoff=cutoff,
        found=found_count,
        refreshed=refreshed_count,
    )
    return sales_table.read().select(*SALES_TABLE_FIELDS)


def _extract_sale_records(
    spark: SparkSession, data_dir: str, wanted: DataFrame, markup: ListingMarkup
) -> DataFrame:
    parsed_df = listings.parse_latest(
        read_table(spark, data_dir, "listing_pages"), markup, only=wanted
    )
    return sales.ledger_from_records(listings.sale_records(parsed_df))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw sales columns, fill defaults, drop incomplete rows and outliers, and normalise floors and streets."""
    return sales.clean_raw_sales(read_table(spark, data_dir, "raw_sales"), "row_id")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of rows each cleaning rule drops and the cumulative fraction dropped, in one pass."""
    return sales.audit_cleaning(read_table(spark, data_dir, "raw_sales"))


JOBS = (
    read_sales_csv,
    merge_sale_files,
    resume_bulk_extract,
    daily_sales_refresh,
    clean_sales,
    cleaning_audit,
)
