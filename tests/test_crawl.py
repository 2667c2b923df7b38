"""Tests for search and listing page processing. The pages are synthetic, and some are deliberately malformed."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from featureyard.jobs import crawl
from featureyard.jobs.sales import daily_sales_refresh
from featureyard.plans import listings
from featureyard.plans.listings import ListingMarkup
from featureyard.plans.search import SearchMarkup
from featureyard.sources.tables import SALE_FIELDS
from featureyard.streaming.listings import stream_sales_refresh
from tests.support import (
    collect_column,
    minutes_after_base,
    build_listing_html,
    read_arrow,
    rows,
    build_search_html,
)


def test_search_results_use_latest_successful_fetch(spark, tables):
    dates = ["2022-01-02", "2022-02-30", " 2023-01-01", "2021-05-05"]
    tables.add(
        "search_pages",
        dict(fetch_id=9, html=build_search_html(["/old"])),
        dict(
            fetch_id=1,
            fetched_at=minutes_after_base(1),
            html=build_search_html(["/tie"]),
        ),
        dict(
            fetch_id=2,
            fetched_at=minutes_after_base(1),
            html=build_search_html(["/b?x&amp;y", "", "/a", "/a"], dates, "1 204"),
        ),
        dict(
            fetch_id=3,
            fetched_at=minutes_after_base(2),
            http_status=429,
            html=build_search_html(["/error"]),
        ),
        dict(fetch_id=4, page_no=2, html=None),
        dict(fetch_id=5, page_no=3, http_status=500),
    )
    assert rows(crawl.search_page_results(spark, tables.dir)) == [
        (
            "north/1",
            1,
            1204,
            "/b?x&y /a /a",
            3,
            "2022-01-02 2021-05-05",
            date(2022, 1, 2),
        ),
        ("north/1", 2, None, "", 0, "", None),
    ]


def test_page_plan_uses_hit_count_from_first_page(spark, tables):
    hits = ["0", "34", "35", "700 000", "many"]
    tables.add(
        "search_pages",
        *[dict(district=count, html=build_search_html(hits=count)) for count in hits],
    )
    tables.add(
        "search_pages",
        dict(district="late", page_no=2, html=build_search_html(hits="99")),
    )
    plan_df = crawl.district_page_plan(spark, tables.dir)
    assert rows(plan_df.groupBy("district").count()) == [
        ("0", 1),
        ("34", 1),
        ("35", 2),
        ("700 000", 20_001),
    ]
    assert collect_column(plan_df.filter("hits = 700000"), "page_no") == list(
        range(1, 20_002)
    )
    assert collect_column(plan_df.filter("hits = 0"), "url") == [
        "/slutpriser/0?objectType=L%C3%A4genhet&page=1"
    ]


def test_links_are_collected_for_listed_districts_only(
    spark, tables, workspace, tmp_path
):
    links_by_district = {"a/1": ["/x", "/y", "/y"], "b/2": ["/y"], "c/3": ["/z"]}
    tables.add(
        "search_pages",
        *[
            dict(district=name, html=build_search_html(links))
            for name, links in links_by_district.items()
        ],
    )
    (tmp_path / "districts.txt").write_text("a/1\nb/2\n")
    links_df = crawl.collect_listing_links(
        spark, tables.dir, workspace.root, district_list=str(tmp_path / "districts.txt")
    )
    assert rows(links_df) == [("/x", 1), ("/y", 2)]
    files = Path(*crawl.get_links_table(workspace).paths()).glob("*.csv")
    assert {file.read_text().splitlines()[0] for file in files} == {"link"}


def test_pagination_stops_at_first_page_older_than_latest_sale(spark, tables):
    tables.add(
        "raw_sales",
        dict(sold_date="2022-06-01"),
        dict(sold_date="2023-13-01"),
        dict(link="link", sold_date="2024-01-01"),
    )
    dates_by_page = {
        1: ["2020-01-01", "2022-06-01"],
        3: ["2022-07-01"],
        4: ["2022-05-31"],
        5: ["2022-08-01"],
    }
    tables.add(
        "search_pages",
        *[
            dict(page_no=page_no, html=build_search_html([f"/{page_no}"], dates))
            for page_no, dates in dates_by_page.items()
        ],
    )
    tables.add("search_pages", dict(district="undated", html=build_search_html(["/u"])))
    assert rows(crawl.links_since_last_sale(spark, tables.dir)) == [
        ("/1", date(2022, 6, 1)),
        ("/3", date(2022, 6, 1)),
    ]


def test_all_links_are_pending_without_sales_table(spark, small_dir, tmp_path):
    pq.write_table(
        read_arrow(small_dir, "search_pages"), tmp_path / "search_pages.parquet"
    )
    assert rows(crawl.pending_links(spark, str(tmp_path))) == rows(
        crawl.get_discovered_links(spark, small_dir)
    )


def test_crawl_progress_includes_every_district(spark, tables):
    tables.add(
        "search_pages",
        dict(html=build_search_html(["/a-b", "/fetched", "/failed"], hits="80")),
        dict(page_no=7, html=build_search_html(["/unseen", "/fetched"])),
        dict(district="south/2", http_status=503),
    )
    tables.add("raw_sales", dict(link="11-/a-b"), dict(link="/unseen"))
    tables.add(
        "listing_pages",
        dict(listing_path="/a-b"),
        dict(listing_path="/fetched"),
        dict(listing_path="/failed", http_status=404),
    )
    assert rows(crawl.district_crawl_progress(spark, tables.dir)) == [
        ("north/1", 3, 2, 4, 3, 1),
        ("south/2", 0, 0, 0, 0, 0),
    ]


def test_shards_are_complete_balanced_deterministic_and_load_independently(
    spark, small_dir, workspace
):
    sharded_df = crawl.shard_link_list(spark, small_dir, workspace.root)
    links = rows(crawl.get_discovered_links(spark, small_dir))
    assert rows(sharded_df, "listing_path") == links
    assert rows(sharded_df) == rows(crawl.shard_link_list(spark, small_dir))
    sizes = dict(sharded_df.groupBy("shard_no").count().collect())
    mean_size = len(links) / 13
    assert sorted(sizes) == list(range(1, 14)) and all(
        abs(size - mean_size) <= 5 * mean_size**0.5 for size in sizes.values()
    )
    assert rows(crawl.load_link_shard(workspace, 4)) == rows(
        sharded_df.filter("shard_no = 4"), "listing_path"
    )


def test_parses_listing_headers_and_reports_errors(spark, tables):
    pages = [
        build_listing_html(
            address="Norra Test-gatan 12B 12",
            subheads=["54,5 m², 2,5 rum", "Lägenhet, Gamla stan, City"],
        ),
        build_listing_html(address="Testgatan", subheads=["m², 3 rum"]),
        build_listing_html(address=None, subheads=[]),
        build_listing_html(subheads=["54,5 m²"]),
        build_listing_html(subheads=["5, 1", "Lägenhet"]),
    ]
    tables.add(
        "listing_pages",
        *[dict(listing_path=str(i), html=html) for i, html in enumerate(pages)],
    )
    assert rows(crawl.listing_headers(spark, tables.dir)) == [
        ("0", "NorraTestgatanB", "12", "54", "2", "Gamlastan", None),
        ("1", "Testgatan", None, None, "3", None, None),
        *[
            (path, *[None] * 5, error)
            for path, error in zip("234", ["address", "size", "area"])
        ],
    ]


def test_duplicate_facts_keep_last_value_even_if_empty(spark, tables):
    facts = [
        ("Slutpris", "1 kr"),
        ("Sista bud", "2 000 kr"),
        ("Utropspris", "5 kr"),
        ("Utropspris", ""),
        ("Prisutveckling", "-70 000 kr (-2.0 %)"),
        ("Avgift", "2\u00a0450 kr/mån"),
        ("Driftskostnad", "900 kr/år"),
        ("BRF", '<a href="/first">First</a>'),
        ("BRF", " Second"),
        ("Våning", "2½tr"),
        ("avgift", "1"),
        ("avgift", "2"),
    ]
    second_fact_box = build_listing_html(
        prices=[], facts=[("Byggår", "1999"), ("Hiss", "Ja")]
    )
    tables.add(
        "listing_pages", dict(html=build_listing_html(facts=facts) + second_fact_box)
    )
    assert rows(
        crawl.listing_facts(spark, tables.dir),
        "price",
        "asking_price",
        "brf",
        "brf_link",
    ) == [("2000", None, " Second", None)]
    assert rows(crawl.listing_amounts(spark, tables.dir)) == [
        ("/a", 2000, None, -70_000, None, None, None, 2.5, "monthly_fee,monthly_cost")
    ]
    assert rows(crawl.unknown_fact_names(spark, tables.dir)) == [("avgift", 2, 1, "/a")]


def test_listing_facts_does_not_extract_headings_or_sales(spark, tables, monkeypatch):
    original_with_facts = listings.with_facts
    captured_dfs = []

    def spy_with_facts(pages_df):
        captured_dfs.append(pages_df)
        return original_with_facts(pages_df)

    monkeypatch.setattr(listings, "with_facts", spy_with_facts)
    html = build_listing_html(
        facts=[("Slutpris", '<div class="sale"><span class="price">7 kr</span></div>')]
    )
    tables.add("listing_pages", dict(html=html.replace('"facts"', '"details"')))
    facts_df = crawl.listing_facts(
        spark, tables.dir, listing_markup=ListingMarkup(fact_box="div.details")
    )
    assert rows(facts_df, "listing_path", "price") == [("/a", "7")]
    assert rows(*captured_dfs, "page.address", "page.subheads", "page.sales") == [
        (None, [], [])
    ]


def test_extracts_one_record_per_sale_and_reports_unusable_pages(
    spark, tables, workspace
):
    facts = [
        ("Slutpris", "9 kr"),
        ("Utropspris", "8 kr"),
        ("Prisutveckling", "±0 kr (+/-0 %)"),
    ]
    tables.add(
        "listing_pages",
        dict(
            listing_path="/a-b",
            html=build_listing_html(["", "1 000 kr", "1 000 kr"], facts, address=None),
        ),
        dict(listing_path="/bare", html=build_listing_html(facts=None)),
        dict(listing_path="/unsold", html=build_listing_html(prices=[])),
        dict(listing_path="/gone", http_status=404),
    )
    records_df = crawl.extract_sale_records(spark, tables.dir, workspace.root)
    assert rows(
        records_df,
        "listing_path",
        "event_index",
        "link",
        "price",
        "asking_price",
        "price_change",
    ) == [
        ("/a-b", 0, "0-/a-b", None, "8", "0"),
        ("/a-b", 1, "1-/a-b", "1000", None, None),
        ("/a-b", 2, "2-/a-b", "1000", None, None),
    ]
    assert rows(workspace.table("unusable_pages").read()) == [
        ("/bare", "no_facts"),
        ("/gone", "fetch_failed"),
        ("/unsold", "no_sales"),
    ]
    file = next(Path(*workspace.table("extracted_sales").paths()).glob("*.csv"))
    assert file.read_text().splitlines()[0] == ";".join(SALE_FIELDS)


def test_incomplete_latest_page_does_not_fall_back_to_older_fetch(
    spark, tables, workspace
):
    old_html = build_listing_html(["1 kr"], [("Avgift", "1 kr/mån"), ("Hiss", "Ja")])
    latest_pages = {
        "/bare": build_listing_html(facts=None),
        "/blank": "",
        "/empty-box": build_listing_html(["2 kr"], []),
        "/null": None,
    }
    tables.add(
        "listing_pages",
        *[dict(listing_path=path, html=old_html) for path in latest_pages],
    )
    for _ in range(2):
        tables.add(
            "listing_pages",
            *[
                dict(fetch_id=10 + i, listing_path=path, html=html)
                for i, (path, html) in enumerate(latest_pages.items())
            ],
        )
    tables.add(
        "listing_pages",
        dict(listing_path=None, html=build_listing_html([], [("Avgift", "3 kr/mån")])),
    )

    records_df = crawl.extract_sale_records(spark, tables.dir, workspace.root)
    assert rows(records_df, "link", "price", "monthly_fee") == [
        ("0-/empty-box", "2", None)
    ]
    assert rows(workspace.table("unusable_pages").read()) == [
        ("/bare", "no_facts"),
        ("/blank", "no_facts"),
        ("/null", "no_facts"),
    ]
    facts_df = crawl.listing_facts(spark, tables.dir)
    assert rows(facts_df, "listing_path", "monthly_fee") == [
        (None, "3"),
        ("/empty-box", None),
    ]
    assert rows(crawl.unknown_fact_names(spark, tables.dir)) == []


def test_batch_and_streaming_jobs_support_custom_selectors(spark, tables):
    page = (
        build_listing_html(["7 kr"])
        .replace('"sale"', '"ui sale wide"')
        .replace('"price"', '"amount"')
    )
    tables.add(
        "listing_pages",
        dict(
            html=page
            + '<div class="sale ui wide"></div><div class="ui sale wide x"></div>'
        ),
    )
    tables.add(
        "search_pages",
        dict(
            html=build_search_html(["/a"], ["2022-11-01"]).replace('"hit"', '"result"')
        ),
    )
    markup = ListingMarkup(sale="div.ui sale wide", sale_price="span.amount")
    for job in (
        crawl.extract_sale_records,
        partial(daily_sales_refresh, search_markup=SearchMarkup(link="a.result")),
        stream_sales_refresh,
    ):
        assert rows(job(spark, tables.dir, listing_markup=markup), "link", "price") == [
            ("0-/a", "7")
        ]


def test_selector_coverage_counts_latest_successful_fetches_only(spark, tables):
    old_fetches = [
        dict(fetched_at=minutes_after_base(-minutes), html='<h1 class="address">')
        for minutes in range(1, 21)
    ]
    latest_fetch = dict(
        fetch_id=50,
        html='<div class="ui sale wide"><DIV class=sale></div><div class="Sale">',
    )
    other_fetches = dict(fetch_id=60, listing_path="/null"), dict(
        fetch_id=70, listing_path="/failed", http_status=500
    )
    tables.add(
        "listing_pages", *old_fetches, latest_fetch, latest_fetch, *other_fetches
    )
    coverage = {
        row[:2]: row[2:] for row in rows(crawl.selector_coverage(spark, tables.dir))
    }
    assert len(coverage) == 14 and coverage["search", "a.hit"] == (0, 0, 0, None)
    assert coverage["listing", "h1.address"] == (2, 0, 0, 50)
    assert (
        coverage["listing", "div.sale"],
        coverage["listing", "div.ui sale wide"],
    ) == ((2, 1, 2, 60), (2, 1, 1, 60))
