"""Incremental updates of the sales and housing feature tables from incoming listing pages.

Both tables record the source fetch of each refreshed listing and accept only newer pages. This makes late pages,
duplicate pages and replayed batches no-ops, without any streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.jobs.crawl import load_raw_sales
from featureyard.jobs.housing import read_macro_indicators
from featureyard.jobs.sales import SALES_TABLE_FIELDS, get_sales_table
from featureyard.operators.keyed import latest_per_key, filter_newer_rows
from featureyard.plans import addresses, housing, listings, sales
from featureyard.plans.listings import ListingMarkup
from featureyard.plans.pages import FETCH_ORDER
from featureyard.session import checkpoint, repartition_if_needed
from featureyard.sources.stored import StoredTable
from featureyard.sources.tables import read_table, stream_table
from featureyard.streaming.runner import MAX_FILES_PER_BATCH, process_available_batches
from featureyard.workspace import Workspace

_LISTING_KEY = ["listing_path"]


def get_updated_records(
    pages: DataFrame, table: StoredTable, markup: ListingMarkup
) -> DataFrame:
    """Return ledger rows from each listing's latest valid page in ``pages``, if it is newer than the stored fetch."""
    valid_df = listings.parse_fetches(pages, markup).filter(
        listings.no_records_reason().isNull()
    )
    latest_df = checkpoint(latest_per_key(valid_df, _LISTING_KEY, FETCH_ORDER))
    updates_df = filter_newer_rows(
        latest_df, table.read(for_keys=latest_df), _LISTING_KEY, FETCH_ORDER
    )
    return sales.ledger_from_records(listings.sale_records(updates_df))


def stream_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Replace each listing's stored sales with those from its latest valid page as new page files arrive."""
    workspace = Workspace(spark, work_dir)
    sales_table = get_sales_table(workspace, data_dir)
    return process_available_batches(
        stream_table(spark, data_dir, "listing_pages", files_per_batch),
        workspace.stream_checkpoint("sales_refresh"),
        lambda pages, _: sales_table.add(
            get_updated_records(pages, sales_table, listing_markup)
        ),
        sales_table,
    ).select(*SALES_TABLE_FIELDS)


def stream_housing_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Upsert housing features from incoming listing pages. The result always matches a full rebuild."""
    workspace = Workspace(spark, work_dir)
    table = _get_live_features_table(workspace)
    macro_df = checkpoint(read_macro_indicators(spark, data_dir))
    gazetteer = read_table(spark, data_dir, "gazetteer")
    provenance_columns = ("origin", "row_id", *_LISTING_KEY, *FETCH_ORDER)

    def build_features(ledger_df: DataFrame) -> DataFrame:
        points_df = _resolve_addresses(
            workspace, sales.raw_addresses(ledger_df), gazetteer
        )
        return housing.housing_features(
            ledger_df, macro_df, points_df, *provenance_columns
        )

    def upsert_batch(pages: DataFrame, _: str) -> None:
        records_df = checkpoint(get_updated_records(pages, table, listing_markup))
        # A row with a null origin records the fetch itself. It acts as a tombstone, replacing the listing's earlier
        # rows and blocking older pages even when cleaning drops every sale on the page.
        fetches_df = records_df.select(*_LISTING_KEY, *FETCH_ORDER).distinct()
        table.add(
            build_features(records_df).unionByName(fetches_df, allowMissingColumns=True)
        )

    if not table.exists():
        table.publish(
            build_features(
                sales.ledger_from_stored(
                    repartition_if_needed(load_raw_sales(spark, data_dir))
                )
            )
        )
    stream_df = stream_table(spark, data_dir, "listing_pages", files_per_batch)
    process_available_batches(
        stream_df, workspace.stream_checkpoint("housing_features"), upsert_batch, table
    )
    return live_housing_features(workspace)


def live_housing_features(workspace: Workspace) -> DataFrame:
    """Return the feature rows that ``stream_housing_features`` has stored so far."""
    features_df = (
        _get_live_features_table(workspace).read().filter(F.col("origin").isNotNull())
    )
    return features_df.select("origin", "row_id", *housing.FEATURE_FIELDS)


def _get_live_features_table(workspace: Workspace) -> StoredTable:
    return workspace.table("live_housing_features", key=_LISTING_KEY)


def _resolve_addresses(
    workspace: Workspace, addresses_df: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Geocode only the unresolved addresses against the gazetteer, and return all points resolved so far."""
    cache_table = workspace.table("resolved_addresses")
    cache_table.add(
        addresses.lookup_unresolved_points(
            gazetteer,
            addresses_df,
            cache_table.read() if cache_table.exists() else None,
        )
    )
    return cache_table.read()


JOBS = (stream_sales_refresh, stream_housing_features)
