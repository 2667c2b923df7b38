"""Parse stored search results for sold flats to discover listings and plan which pages to fetch."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.parsing import to_count, to_date, without
from featureyard.kernels.markup import Page
from featureyard.operators.joins import lookup
from featureyard.plans.pages import parse_current_pages, filter_successful
from featureyard.session import checkpoint

PAGE_KEY = ("district", "page_no")
HITS_PER_PAGE = 35
# URL template for a result page, formatted with the district and page number.
PAGE_URL = "/slutpriser/%s?objectType=L%%C3%%A4genhet&page=%d"

_PAGES_PER_BLOCK = 10_000


class SearchMarkup(NamedTuple):
    """Selectors for the elements of a result page, in ``tag.class`` form."""

    hit_count: str = "span.hits"
    link: str = "a.hit"
    sold_date: str = "p.sold"

    def read(self, html: str | None) -> dict:
        page = Page(html)
        return {
            "hits": page.first_text(self.hit_count),
            "links": [anchor.href for anchor in page.select(self.link) if anchor.href],
            "dates": list(map(page.text, page.select(self.sold_date))),
        }


def parse_results(
    search_pages: DataFrame,
    markup: SearchMarkup = SearchMarkup(),
    only: DataFrame | None = None,
) -> DataFrame:
    """Extract ``hits``, the ``links`` and ``sold_dates`` arrays, and ``newest_date`` from each current page.

    ``only`` is an optional materialized DataFrame of the districts to include.
    """
    page_ddl = "page struct<hits: string, links: array<string>, dates: array<string>>"
    parsed = parse_current_pages(search_pages, PAGE_KEY, page_ddl, markup.read, only)
    return parsed.select(
        "district",
        "page_no",
        to_count(without(F.col("page.hits"), " ")).cast("bigint").alias("hits"),
        "page.links",
        F.array_compact(F.transform("page.dates", to_date)).alias("sold_dates"),
    ).withColumn("newest_date", F.array_max("sold_dates"))


def district_links(results: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``district`` and ``listing_path``."""
    return results.select(
        "district", F.explode("links").alias("listing_path")
    ).distinct()


def page_count(hits: Column) -> Column:
    """Return the number of pages to fetch. Adds a page if the last is full, in case sales were added mid-crawl."""
    return (F.floor(hits / HITS_PER_PAGE) + 1).cast("int")


def plan_pages(first_pages: DataFrame) -> DataFrame:
    """Generate one row with a ``url`` per page to fetch, based on the ``hits`` on each district's first page."""
    n_pages = page_count(F.col("hits"))
    block_start = F.col("block")
    # Explode in two steps so that an extreme hit count never builds one huge array.
    blocks = first_pages.select(
        "district",
        "hits",
        F.explode(F.sequence(F.lit(1), n_pages, F.lit(_PAGES_PER_BLOCK))).alias(
            "block"
        ),
    )
    page_no = F.explode(
        F.sequence(block_start, F.least(block_start + (_PAGES_PER_BLOCK - 1), n_pages))
    )
    planned = blocks.select("district", page_no.alias("page_no"), "hits")
    return planned.withColumn("url", F.format_string(PAGE_URL, "district", "page_no"))


def links_since(results: DataFrame, cutoff: Column) -> DataFrame:
    """Return distinct links, stopping before each district's first page with no sale on or after ``cutoff``.

    Results are sorted newest first, so these pages cover every sale since the cutoff and may include older ones.
    """
    pages = checkpoint(results.select("district", "page_no", "links", "newest_date"))
    has_no_recent_sales = F.col("newest_date").isNull() | (
        F.col("newest_date") < cutoff
    )
    stop_pages = (
        pages.filter(has_no_recent_sales)
        .groupBy("district")
        .agg(F.min("page_no").alias("stop"))
    )
    is_recent = F.col("stop").isNull() | (F.col("page_no") < F.col("stop"))
    recent_pages = lookup(pages, stop_pages, ["district"], keys_like=pages).filter(
        is_recent
    )
    return recent_pages.select(F.explode("links").alias("listing_path")).distinct()


def crawl_progress(
    search_pages: DataFrame,
    stored_listings: DataFrame,
    listing_pages: DataFrame,
    markup: SearchMarkup,
) -> DataFrame:
    """Count each district's planned and missing pages, and its listings found, not yet stored and ready to extract."""
    results = checkpoint(
        parse_results(search_pages, markup).select(
            "district", "page_no", "hits", "links"
        )
    )

    page_counts = results.filter(F.col("page_no") == 1).select(
        "district", page_count(F.col("hits")).alias("planned")
    )
    planned_count = F.max("planned").cast("bigint")
    page_stats = (
        lookup(results, page_counts, ["district"], keys_like=results)
        .groupBy("district")
        .agg(
            planned_count.alias("planned_pages"),
            (
                planned_count
                - F.count_if(F.col("page_no").between(1, F.col("planned")))
            ).alias("missing_pages"),
        )
    )

    # Union both sources so one lookup gives the status: true if stored, false if only fetched, null if neither.
    stored_flags = stored_listings.select(
        "listing_path", F.lit(True).alias("stored")
    ).unionByName(
        filter_successful(listing_pages).select(
            "listing_path", F.lit(False).alias("stored")
        )
    )
    listing_status = stored_flags.groupBy("listing_path").agg(
        F.max("stored").alias("stored")
    )
    links = results.select(F.explode("links").alias("listing_path"))
    listing_stats = (
        lookup(
            district_links(results), listing_status, ["listing_path"], keys_like=links
        )
        .groupBy("district")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(~F.col("stored").eqNullSafe(True)).alias("pending"),
            F.count_if(~F.col("stored")).alias("ready"),
        )
    )
    districts = search_pages.select("district").distinct()
    return (
        districts.join(page_stats, "district", "left")
        .join(listing_stats, "district", "left")
        .fillna(0)
    )
