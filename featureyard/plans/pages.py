"""Shared parsing and deduplication for search and listing pages, which may be fetched many times.

HTML is parsed in the scan tasks, so only the extracted fields are sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.kernels.markup import Page
from featureyard.operators.batches import convert_columns
from featureyard.operators.joins import with_match
from featureyard.operators.keyed import latest_per_key
from featureyard.session import create_local_df, repartition_if_needed

FETCH_ORDER = ("fetched_at", "fetch_id")

# Maximum number of key hashes to broadcast when filtering pages to avoid unnecessary parsing.
MAX_LISTED_PAGES = 500_000
_HOT_PAGE_THRESHOLD = 10
_MAX_HOT_PAGES = 1000

type Reader = Callable[[str | None], object]


def filter_successful(fetches: DataFrame) -> DataFrame:
    return fetches.filter(F.col("http_status") == 200)


def parse_all_fetches(
    fetches: DataFrame, keys: Sequence[str], output_ddl: str, parser: Reader
) -> DataFrame:
    """Parse each successful fetch, returning its keys, ordering columns and the column defined by ``output_ddl``."""
    return _parse_pages(_prepare_for_parsing(fetches, keys), output_ddl, parser)


def parse_current_pages(
    fetches: DataFrame,
    keys: Sequence[str],
    output_ddl: str,
    parser: Reader,
    only: DataFrame | None = None,
    *,
    condense: Callable[[DataFrame], DataFrame] = lambda parsed: parsed,
) -> DataFrame:
    """Like ``parse_all_fetches``, but return only the latest successful fetch of each page.

    ``only`` is an optional materialized DataFrame of the keys to include.

    ``condense`` shrinks the parsed rows before the sort and shuffle. It must not drop rows, or an older fetch would
    be selected in place of the dropped one.
    """
    pages = _drop_stale_hot_page_fetches(
        _prepare_for_parsing(fetches, keys), filter_successful(fetches), keys
    )
    if only is not None and only.count() <= MAX_LISTED_PAGES:
        key_hash = F.xxhash64(*only.columns)
        pages = pages.join(
            F.broadcast(only.select(key_hash.alias("_wanted"))),
            key_hash == F.col("_wanted"),
            "left_semi",
        )
    latest = latest_per_key(
        condense(_parse_pages(pages, output_ddl, parser)), keys, FETCH_ORDER
    )
    return latest if only is None else with_match(latest, only, only.columns)


def count_selector_matches(
    fetches: DataFrame, keys: Sequence[str], selectors: Sequence[str]
) -> DataFrame:
    """Count current pages, matching pages and matched elements per selector, with the lowest unmatched fetch id."""
    selectors = sorted(set(selectors))

    def count_matches(html: str | None) -> list[int]:
        page = Page(html)
        return [len(page.select(selector)) for selector in selectors]

    pages = parse_current_pages(fetches, keys, "matches array<int>", count_matches)
    match_counts = (
        pages.select("fetch_id", F.posexplode("matches").alias("selector_no", "found"))
        .groupBy("selector_no")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("found") > 0).alias("matched_pages"),
            F.sum("found").alias("elements"),
            F.min(F.when(F.col("found") == 0, F.col("fetch_id"))).alias("example_miss"),
        )
    )
    selector_lookup = create_local_df(
        fetches.sparkSession, enumerate(selectors), "selector_no int, selector string"
    )
    selector_stats = selector_lookup.join(match_counts, "selector_no", "left").drop(
        "selector_no"
    )
    return selector_stats.fillna(0, ["pages", "matched_pages", "elements"])


def _prepare_for_parsing(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return repartition_if_needed(
        filter_successful(fetches).select(*keys, *FETCH_ORDER, "html")
    )


def _parse_pages(pages: DataFrame, output_ddl: str, parser: Reader) -> DataFrame:
    return convert_columns(
        pages, ["html"], output_ddl, lambda batch: list(map(parser, batch.to_pylist()))
    )


def _drop_stale_hot_page_fetches(
    pages: DataFrame, fetches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop superseded fetches of the most frequently fetched pages, identified without reading the HTML column."""
    page_key = F.struct(*keys)
    fetch_order = F.struct(*FETCH_ORDER)
    fetch_counts = fetches.groupBy(*keys).agg(
        F.count("*").alias("fetches"), F.max(fetch_order).alias("_latest")
    )
    hot_pages = (
        fetch_counts.filter(F.col("fetches") >= _HOT_PAGE_THRESHOLD)
        .orderBy(F.desc("fetches"))
        .limit(_MAX_HOT_PAGES)
    )
    is_superseded = (page_key == F.col("_page")) & (fetch_order < F.col("_latest"))
    return pages.join(
        F.broadcast(hot_pages.select(page_key.alias("_page"), "_latest")),
        is_superseded,
        "left_anti",
    )
