"""Jobs that build the housing feature table and its lookup tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.functions.parsing import to_date
from featureyard.jobs.exchange import (
    export_scraper_files,
    read_source_files,
    read_sales_source_files,
    read_series_files,
)
from featureyard.jobs.sales import clean_sales, load_current_sales, merge_sale_files
from featureyard.operators.keyed import union_tables
from featureyard.operators.ordering import number_rows
from featureyard.operators.splits import OrderedSplit
from featureyard.operators.timeseries import enrich_by_month
from featureyard.plans import addresses, economy, housing, listings, sales
from featureyard.plans.addresses import KnownPoints
from featureyard.plans.listings import ListingMarkup
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.economy_files import SeriesFiles
from featureyard.sources.files import Folder, fingerprint_paths
from featureyard.sources.layouts import SEMICOLON_DELIMITED
from featureyard.sources.stored import StoredTable
from featureyard.sources.tables import read_table, table_path
from featureyard.workspace import Workspace

# Default cutoff date: the earlier build is assumed to cover all sales before it.
EARLIER_BUILD_DATE = date(2020, 1, 1)

_FOLD_BOUNDARIES_FILE = "_fold_ends.json"


def read_macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return economy.economy_by_month(read_table(spark, data_dir, "macro_series"))


def read_gazetteer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return addresses.gazetteer_points(read_table(spark, data_dir, "gazetteer"))


def get_feature_table(workspace: Workspace) -> StoredTable:
    """Return the table of scaled features by ``row_id``, including unscaled coordinates and their source."""
    return workspace.table("housing_features")


def load_or_build_features(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load the published housing features, building them first if the table does not exist."""
    table = get_feature_table(workspace)
    spark = workspace.spark
    if not table.exists():
        raw = load_current_sales(workspace, data_dir)
        table.publish(
            _compute_features(
                raw,
                read_macro_indicators(spark, data_dir),
                read_gazetteer_points(spark, data_dir),
            )
        )
    return table.read().select("row_id", *housing.FEATURE_FIELDS)


def load_training_view(workspace: Workspace, data_dir: str) -> DataFrame:
    """Return the ``training_view`` of the published features. Fold boundaries are computed and stored once per build."""
    features = load_or_build_features(workspace, data_dir)
    build_dir = Folder(workspace.spark, get_feature_table(workspace).paths()[-1])
    if not build_dir.has(_FOLD_BOUNDARIES_FILE):
        with suppress(FileExistsError):
            build_dir.write_json(
                _FOLD_BOUNDARIES_FILE, housing.training_split(features).fold_ends
            )
    return housing.training_view(
        features,
        OrderedSplit("row_id", tuple(build_dir.read_json(_FOLD_BOUNDARIES_FILE))),
    )


def _compute_features(
    raw: DataFrame,
    indicators: DataFrame,
    points: DataFrame,
    known: KnownPoints | None = None,
) -> DataFrame:
    cleaned = sales.clean_raw_sales(raw, "row_id", "has_number", read_whole=True)
    return _build_scaled_features(
        addresses.geocode_sales(cleaned, points, known, sales.raw_addresses(raw)),
        indicators,
    )


def _build_scaled_features(geocoded: DataFrame, indicators: DataFrame) -> DataFrame:
    features = housing.features_from_geocoded(geocoded, indicators)
    return features.select("row_id", *housing.FEATURE_FIELDS, "point_source", "point")


def monthly_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample yearly and irregular economic series to months, interpolate gaps by time, and add monthly changes."""
    return economy.monthly_grid(read_table(spark, data_dir, "macro_series"))


def sales_with_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned sales with monthly GDP, unemployment and interest rate (null outside a series' date range)."""
    sales_df = clean_sales(spark, data_dir).select(
        "row_id", "link", "sold_date", "price"
    )
    return enrich_by_month(
        sales_df, read_macro_indicators(spark, data_dir), "sold_date"
    )


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct address in the cleaned sales against the gazetteer, and flag unmatched addresses."""
    sales_with_street = addresses.with_house_no(
        clean_sales(spark, data_dir).filter(F.col("street_name").isNotNull())
    )
    counts = sales_with_street.groupBy(*addresses.ADDRESS_KEY).agg(
        F.count("*").alias("sale_count")
    )
    geocoded = counts.join(
        read_gazetteer_points(spark, data_dir), list(addresses.ADDRESS_KEY), "left"
    )
    return geocoded.withColumnRenamed("house_no", "street_no").withColumn(
        "located", F.col("lat").isNotNull()
    )


def known_address_points(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    built_on: date = EARLIER_BUILD_DATE,
) -> DataFrame:
    """Publish address-level and street-level coordinate lookups for the sales before ``built_on``."""
    workspace = Workspace(spark, work_dir)
    historical_sales = clean_sales(spark, data_dir).filter(
        F.col("sold_date") < built_on
    )
    known_points = KnownPoints.of_sales(
        historical_sales, read_gazetteer_points(spark, data_dir)
    )
    by_address = workspace.table("known_addresses").publish(known_points.addresses)
    by_street = workspace.table("known_streets").publish(
        KnownPoints(by_address).streets
    )
    lookups = {"address": by_address, "street": by_street}
    points = union_tables(
        [
            df.select(F.lit(level).alias("point_level"), "*")
            for level, df in lookups.items()
        ]
    )
    return points.withColumnRenamed("house_no", "street_no")


def coordinate_audit(
    spark: SparkSession, data_dir: str, *, built_on: date = EARLIER_BUILD_DATE
) -> DataFrame:
    """Count sales per area by coordinate source: already known as of ``built_on``, gazetteer lookup, or unmatched."""
    cleaned = sales.clean_raw_sales(
        read_table(spark, data_dir, "raw_sales"), "row_id", "has_number"
    )
    return addresses.audit_point_sources(
        cleaned, read_gazetteer_points(spark, data_dir), F.col("sold_date") < built_on
    )


def build_housing_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sales_csv: str | None = None,
    economy_csv: str | None = None,
    series_files: SeriesFiles = SeriesFiles(),
) -> DataFrame:
    """Build the feature table from semicolon-delimited files: clean, add macro indicators, geocode, and scale.

    The table is published for the training jobs and exported as semicolon-delimited files. Rejected sales, including
    those with an unparseable floor, are quarantined in 'dropped_sales' with the validation rule they failed.
    Macro indicators are read from ``economy_csv``, which contains all series, or from one file per series.
    """
    workspace = Workspace(spark, work_dir)

    def read_series() -> DataFrame:
        if any(series_files):
            return read_series_files(workspace, data_dir, series_files)
        return read_source_files(
            workspace, data_dir, "macro_series", SEMICOLON_DELIMITED, economy_csv
        )

    raw, series = run_concurrently(
        spark,
        [lambda: read_sales_source_files(workspace, data_dir, sales_csv), read_series],
    )
    return _build_from_files(
        workspace,
        "build_housing_features",
        raw,
        series,
        read_gazetteer_points(spark, data_dir),
    )


def features_from_sale_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sale_files: str | None = None,
    series_files: SeriesFiles = SeriesFiles(),
) -> DataFrame:
    """Merge the scraped sales files, then build the feature table from the stored result and the macro series files.

    Sales are identified by their ``line_no`` in the merged output. Any files not provided are first exported from the
    source tables. An unrecognized file header fails the job before anything is merged or built.
    """
    workspace = Workspace(spark, work_dir)
    sales_dir, series = run_concurrently(
        spark,
        [
            lambda: sale_files or export_scraper_files(workspace, data_dir),
            lambda: read_series_files(workspace, data_dir, series_files),
        ],
    )
    raw = merge_sale_files(
        spark, data_dir, workspace.root, sale_files=sales_dir
    ).withColumn("row_id", F.col("line_no"))
    features = _build_from_files(
        workspace,
        "features_from_sale_files",
        raw,
        series,
        read_gazetteer_points(spark, data_dir),
    )
    return features.withColumnRenamed("row_id", "line_no")


def _build_from_files(
    workspace: Workspace, job: str, raw: DataFrame, series: DataFrame, points: DataFrame
) -> DataFrame:
    """Build, publish and export the features, and report row counts. Sales are parsed and validated only once."""
    validated = sales.validate_sales(raw).select(
        "row_id", *sales.CLEAN_FIELDS, "has_number", "floor_text", "broken_rule"
    )
    validated = checkpoint(validated)
    cleaned = sales.filter_valid_sales(validated, "row_id", "has_number")
    scaled = _build_scaled_features(
        addresses.geocode_sales(cleaned, points, addresses_like=cleaned),
        economy.economy_by_month(series),
    )

    def publish_features() -> DataFrame:
        features = (
            get_feature_table(workspace)
            .publish(scaled)
            .select("row_id", *housing.FEATURE_FIELDS)
        )
        workspace.table("housing_features_csv", layout=SEMICOLON_DELIMITED).publish(
            features
        )
        return features

    def quarantine_rejected_sales() -> int:
        rejected = validated.select(
            "row_id", "link", "floor_text", "broken_rule"
        ).dropna(subset="broken_rule")
        return workspace.table("dropped_sales").publish(rejected).count()

    features, rejected_count = run_concurrently(
        workspace.spark, [publish_features, quarantine_rejected_sales]
    )
    total_count = features.count() + rejected_count
    workspace.report(
        job,
        rows=total_count,
        removed=rejected_count,
        percent_removed=100 * rejected_count // max(total_count, 1),
    )
    return features


def daily_housing_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    run_date: date | None = None,
    first_build: date = EARLIER_BUILD_DATE,
) -> DataFrame:
    """Rebuild the feature table, reusing the previous build's coordinates and geocoding only unresolved addresses.

    The input includes sales that the refresh jobs have added to the workspace. If no feature table exists, one is
    backfilled from the sales before ``first_build``. Reruns for the same ``run_date`` (today by default) are
    idempotent as long as the input is unchanged.
    """
    workspace = Workspace(spark, work_dir)
    table = get_feature_table(workspace)
    raw = load_current_sales(workspace, data_dir)
    indicators = read_macro_indicators(spark, data_dir)
    gazetteer = read_table(spark, data_dir, "gazetteer")
    if not table.exists():
        historical_sales = raw.filter(to_date(F.col("sold_date")) < first_build)
        table.publish(
            _compute_features(
                historical_sales, indicators, addresses.gazetteer_points(gazetteer)
            )
        )

    run_date = run_date or datetime.now(UTC).date()
    sale_paths = workspace.table("sales").paths() or [table_path(data_dir, "raw_sales")]
    fingerprint = fingerprint_paths(
        spark,
        [
            *sale_paths,
            table_path(data_dir, "macro_series"),
            table_path(data_dir, "gazetteer"),
        ],
    )
    known_points = KnownPoints.of_build(table.read())
    points = addresses.lookup_unresolved_points(
        gazetteer, sales.raw_addresses(raw), known_points.addresses
    )
    features = table.publish(
        _compute_features(raw, indicators, points, known_points),
        label=f"{run_date}-{fingerprint}",
    )
    sale_count, reused_count = features.agg(
        F.count("*"), F.count_if(F.col("point_source").isin("address", "street"))
    ).first()
    workspace.report(
        "daily_housing_features",
        run_date=run_date,
        sales=sale_count,
        known_coordinates=reused_count,
    )
    return features.drop("point")


def features_from_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Backfill housing features directly from the stored listing pages, without an intermediate sales file."""
    workspace = Workspace(spark, work_dir)
    parsed = checkpoint(
        listings.parse_current(
            read_table(spark, data_dir, "listing_pages"), listing_markup
        )
    )
    indicators = read_macro_indicators(spark, data_dir)
    points = read_gazetteer_points(spark, data_dir)
    page_features = housing.housing_features(
        listings.sale_records(parsed), indicators, points
    )
    records_per_page = F.when(
        listings.no_records_reason().isNull(), F.size("page.sales")
    )
    features, (page_count, record_count) = run_concurrently(
        spark,
        [
            lambda: workspace.table("page_features").publish(page_features),
            parsed.agg(F.count("*"), F.sum(records_per_page)).first,
        ],
    )
    workspace.report(
        "features_from_pages",
        pages=page_count,
        records=record_count or 0,
        kept=features.count(),
    )
    return features


def restore_sale_units(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the stored, scaled features back to their original units, with prices formatted for reports."""
    return housing.to_original_units(
        load_or_build_features(Workspace(spark, work_dir), data_dir)
    )


def housing_training_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Number the trainable sales in order, hold out the last 20% for testing, and split the rest into five folds.

    Models get the same split with their inputs from ``plans.housing.training_view`` and ``split_inputs_and_labels``.
    """
    features = load_or_build_features(Workspace(spark, work_dir), data_dir)
    numbered = number_rows(
        features.filter(housing.is_trainable()).select("row_id", housing.LABEL),
        ["row_id"],
        "row_no",
    )
    return (
        OrderedSplit.of(numbered, "row_id")
        .assign(numbered)
        .select("row_id", "row_no", "split_name", "fold", housing.LABEL)
    )


JOBS = (
    monthly_economy,
    sales_with_economy,
    geocode_addresses,
    known_address_points,
    coordinate_audit,
    build_housing_features,
    daily_housing_features,
    features_from_pages,
    features_from_sale_files,
    restore_sale_units,
    housing_training_split,
)
