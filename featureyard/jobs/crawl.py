"""Crawl planning and data extraction jobs for stored search and listing pages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.operators.joins import without_match
from featureyard.operators.keyed import union_tables
from featureyard.plans import listings, sales, search
from featureyard.plans.listings import ListingMarkup
from featureyard.plans.pages import count_selector_matches
from featureyard.plans.search import SearchMarkup
from featureyard.session import checkpoint, run_concurrently, create_local_df
from featureyard.sources.files import Folder
from featureyard.sources.layouts import KEY_LIST_LAYOUT, SEMICOLON_DELIMITED
from featureyard.sources.stored import StoredTable
from featureyard.sources.tables import SALE_FIELDS, SCHEMAS, read_table
from featureyard.workspace import Workspace

DISTRICT_LIST = replace(KEY_LIST_LAYOUT, header=False)


def get_links_table(workspace: Workspace) -> StoredTable:
    """Return the table of discovered listing links, stored one per line with a ``link`` header."""
    return workspace.table("links", layout=KEY_LIST_LAYOUT)


def link_shards(workspace: Workspace) -> StoredTable:
    return workspace.table(
        "link_shards", layout=replace(KEY_LIST_LAYOUT, partition_by=("shard_no",))
    )


def load_link_shard(workspace: Workspace, shard_no: int) -> DataFrame:
    """Load the links assigned to one scraper, reading only that shard's partition."""
    return (
        link_shards(workspace)
        .read()
        .filter(F.col("shard_no") == shard_no)
        .select("link")
    )


def load_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales table, or return an empty DataFrame if no extraction has written it yet."""
    if Folder(spark, data_dir).has("raw_sales.parquet"):
        return read_table(spark, data_dir, "raw_sales")
    return create_local_df(spark, [], SCHEMAS["raw_sales"])


def get_discovered_links(
    spark: SparkSession, data_dir: str, markup: SearchMarkup = SearchMarkup()
) -> DataFrame:
    """Return the distinct ``listing_path`` values from the current search pages."""
    return (
        _read_search_results(spark, data_dir, markup)
        .select(F.explode("links").alias("listing_path"))
        .distinct()
    )


def _read_search_results(
    spark: SparkSession, data_dir: str, markup: SearchMarkup
) -> DataFrame:
    return search.parse_results(read_table(spark, data_dir, "search_pages"), markup)


def _read_listings(
    spark: SparkSession, data_dir: str, markup: ListingMarkup
) -> DataFrame:
    return listings.parse_current(read_table(spark, data_dir, "listing_pages"), markup)


def _load_stored_listing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_sales(spark, data_dir).select(
        sales.listing_of(F.col("link")).alias("listing_path")
    )


def search_page_results(
    spark: SparkSession, data_dir: str, *, search_markup: SearchMarkup = SearchMarkup()
) -> DataFrame:
    """Extract the hit count, listing links and sale dates from the current snapshot of each search page."""
    return _read_search_results(spark, data_dir, search_markup).select(
        "district",
        "page_no",
        "hits",
        F.array_join("links", " ").alias("links"),
        F.size("links").alias("link_count"),
        F.array_join(F.col("sold_dates").cast("array<string>"), " ").alias(
            "sold_dates"
        ),
        "newest_date",
    )


def district_page_plan(
    spark: SparkSession, data_dir: str, *, search_markup: SearchMarkup = SearchMarkup()
) -> DataFrame:
    """List the result pages to fetch for each district, based on the hit count on its first page."""
    first_pages = read_table(spark, data_dir, "search_pages").filter(
        F.col("page_no") == 1
    )
    return search.plan_pages(search.parse_results(first_pages, search_markup))


def collect_listing_links(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    district_list: str | None = None,
    search_markup: SearchMarkup = SearchMarkup(),
) -> DataFrame:
    """Save the distinct listing links for bulk extraction and return the district count per link.

    ``district_list`` is a file with one district per line. If omitted, a list of all districts is written
    to the workspace and used instead.
    """
    workspace = Workspace(spark, work_dir)
    pages = read_table(spark, data_dir, "search_pages")
    if district_list:
        districts = DISTRICT_LIST.read(spark, [district_list], "district string")
    else:
        districts = workspace.table("districts", layout=DISTRICT_LIST).publish(
            pages.select("district").distinct()
        )

    district_links = search.district_links(
        search.parse_results(pages, search_markup, only=districts)
    )
    district_counts = checkpoint(
        district_links.groupBy("listing_path").agg(F.count("*").alias("districts"))
    )
    published_links = get_links_table(workspace).publish(
        district_counts.select(F.col("listing_path").alias("link"))
    )
    return published_links.toDF("listing_path").join(district_counts, "listing_path")


def shard_link_list(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    shards: int = 13,
    search_markup: SearchMarkup = SearchMarkup(),
) -> DataFrame:
    """Hash-partition the links across scrapers, so shard assignments are stable between runs."""
    shard_no = (F.pmod(F.xxhash64("link"), F.lit(shards)) + 1).cast("int")
    links = (
        get_discovered_links(spark, data_dir, search_markup)
        .toDF("link")
        .withColumn("shard_no", shard_no)
    )
    # Rebalance to avoid small files while still splitting large shards across tasks.
    published_links = link_shards(Workspace(spark, work_dir)).publish(
        links.hint("rebalance", "shard_no")
    )
    return published_links.withColumnRenamed("link", "listing_path")


def pending_links(
    spark: SparkSession, data_dir: str, *, search_markup: SearchMarkup = SearchMarkup()
) -> DataFrame:
    """List the discovered listings that have no stored sale record yet."""
    links = get_discovered_links(spark, data_dir, search_markup)
    return without_match(
        links, _load_stored_listing_paths(spark, data_dir), ["listing_path"]
    )


def links_since_last_sale(
    spark: SparkSession, data_dir: str, *, search_markup: SearchMarkup = SearchMarkup()
) -> DataFrame:
    """List the links for an incremental crawl, from the result pages going back to the latest stored sale date."""
    (cutoff,) = (
        sales.sale_dates(load_raw_sales(spark, data_dir))
        .agg(sales.high_water_mark("sold_date"))
        .first()
    )
    results = _read_search_results(spark, data_dir, search_markup)
    return search.links_since(results, F.lit(cutoff)).withColumn(
        "cutoff", F.lit(cutoff)
    )


def district_crawl_progress(
    spark: SparkSession, data_dir: str, *, search_markup: SearchMarkup = SearchMarkup()
) -> DataFrame:
    """Report bulk crawl progress for each district."""
    return search.crawl_progress(
        read_table(spark, data_dir, "search_pages"),
        _load_stored_listing_paths(spark, data_dir),
        read_table(spark, data_dir, "listing_pages"),
        search_markup,
    )


def listing_headers(
    spark: SparkSession,
    data_dir: str,
    *,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Parse street, number, size, rooms and area from each listing's headings, or report which heading failed."""
    return listings.with_headers(_read_listings(spark, data_dir, listing_markup)).drop(
        "page"
    )


def listing_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Pivot each listing's key-value facts into fixed string columns, keeping the last value for duplicate keys."""
    return listings.with_facts(
        _read_listings(spark, data_dir, listing_markup.facts_only())
    ).drop("page")


def listing_amounts(
    spark: SparkSession,
    data_dir: str,
    *,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Parse each listing's prices, fees, year and floor as numbers, and report the fields that fail to parse."""
    return listings.parse_amounts(_read_listings(spark, data_dir, listing_markup))


def unknown_fact_names(
    spark: SparkSession,
    data_dir: str,
    *,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Report unrecognized fact names to detect schema drift in the listing pages."""
    return listings.unknown_facts(_read_listings(spark, data_dir, listing_markup))


def unusable_listing_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Report listings whose stored pages yield no sale records, with the reason, so they can be refetched."""
    parsed = _read_listings(spark, data_dir, listing_markup)
    return listings.unusable_pages(read_table(spark, data_dir, "listing_pages"), parsed)


def extract_sale_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    listing_markup: ListingMarkup = ListingMarkup(),
) -> DataFrame:
    """Write a sales file with one record per past sale on the listing pages, plus a table of unusable pages."""
    workspace = Workspace(spark, work_dir)
    pages = read_table(spark, data_dir, "listing_pages")
    parsed = checkpoint(listings.parse_current(pages, listing_markup))
    records = listings.sale_records(parsed).select(*SALE_FIELDS)
    sales_df, _ = run_concurrently(
        spark,
        [
            lambda: workspace.table(
                "extracted_sales", layout=SEMICOLON_DELIMITED
            ).publish(records),
            lambda: workspace.table("unusable_pages").publish(
                listings.unusable_pages(pages, parsed)
            ),
        ],
    )
    event_index = F.substring_index("link", "-", 1).cast("int")
    return sales_df.select(
        sales.listing_of(F.col("link")).alias("listing_path"),
        event_index.alias("event_index"),
        "*",
    )


def selector_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    search_markup: SearchMarkup = SearchMarkup(),
    listing_markup: ListingMarkup = ListingMarkup(),
    also_try: str = "div.ui sale wide",
) -> DataFrame:
    """Evaluate each extraction selector independently on all current pages to find where it fails to match.

    ``also_try`` is a comma-separated list of additional selectors for the listing pages.
    """
    page_configs = {
        "search": (search.PAGE_KEY, search_markup),
        "listing": (
            listings.PAGE_KEY,
            [*listing_markup, *filter(None, map(str.strip, also_try.split(",")))],
        ),
    }
    return union_tables(
        [
            count_selector_matches(
                read_table(spark, data_dir, f"{page_kind}_pages"), keys, selectors
            ).select(F.lit(page_kind).alias("page_kind"), "*")
            for page_kind, (keys, selectors) in page_configs.items()
        ]
    )


JOBS = (
    search_page_results,
    district_page_plan,
    collect_listing_links,
    shard_link_list,
    pending_links,
    links_since_last_sale,
    district_crawl_progress,
    listing_headers,
    listing_facts,
    listing_amounts,
    unknown_fact_names,
    unusable_listing_pages,
    extract_sale_records,
    selector_coverage,
)
