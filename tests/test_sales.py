"""Tests for reading, merging, refreshing, cleaning and profiling raw sales."""

from datetime import date

import numpy as np
import pytest

from featureyard.jobs import crawl, market, sales
from featureyard.operators import ordering
from featureyard.sources.sale_files import SCRAPER_LABELS
from featureyard.sources.tables import SALE_FIELDS
from tests.support import build_listing_html, rows, build_search_html


def test_cleaning_accepts_boundary_values_and_audits_violations_by_rule(spark, tables):
    valid_rows = [
        dict(
            street_no="300", floor_text="36", year_built="1850", sold_date="2012-01-01"
        ),
        dict(street_no="?", price="Borttagen", brf="", street_name="E-lm"),
        dict(sold_date="2021-02-30", year_built="2999"),
    ]
    invalid_rows = [
        dict(link="link", street_no="301"),
        dict(street_name="Adresssaknas"),
        dict(street_no="301"),
        dict(area="", year_built=None),
        dict(floor_text=""),
        dict(floor_text="vind"),
        dict(floor_text="36½"),
        dict(year_built="1849"),
        dict(sold_date="2011-12-31"),
    ]
    tables.add("raw_sales", *valid_rows, *invalid_rows)
    clean_df = sales.clean_sales(spark, tables.dir)
    assert rows(
        clean_df, "row_id", "street_name", "street_no", "price", "monthly_fee", "brf"
    ) == [
        (1, "Elm", 300, 3_500_000, 0, "NoBRF"),
        (2, "Elm", 1, None, 0, "NoBRF"),
        (3, "Elm", 2, 3_500_000, 0, "NoBRF"),
    ]
    audit = rows(
        sales.cleaning_audit(spark, tables.dir),
        "rule_no",
        "removed",
        "remaining",
        "percent_removed",
    )
    assert audit == [
        (rule_no, 1, 12 - rule_no, 100 * rule_no // 12) for rule_no in range(1, 10)
    ]


@pytest.fixture
def delivered(tmp_path) -> str:
    """Return a directory of two sales CSVs that mimic an external export, with CRLF endings and a repeated header."""
    csv_dir = tmp_path / "delivered"
    csv_dir.mkdir()

    def format_line(row_id, file_no, **fields) -> str:
        return (
            ";".join(
                [
                    str(row_id),
                    str(file_no),
                    *[fields.get(name, "") for name in SALE_FIELDS],
                ]
            )
            + "\r\n"
        )

    header = format_line("row_id", "file_no", **dict(zip(SALE_FIELDS, SALE_FIELDS)))
    (csv_dir / "2.csv").write_text(
        header + format_line(1, 2, link="0-/a", sqm="big", sold_date="okänt"),
        encoding="utf-8",
    )
    (csv_dir / "1.csv").write_text(
        header
        + format_line(8, 1, link="0-/b", sqm="12.0")
        + header
        + format_line(5, 1, link="0-/b", brf='"x;\ny"')
    )
    return str(csv_dir)


def test_delivered_files_are_cast_without_dropping_rows(spark, tables, delivered):
    typed_df = sales.read_sales_csv(spark, tables.dir, sales_csv=delivered)
    assert rows(typed_df, "row_id", "sqm", "agency", "rejected") == [
        (1, None, None, "sqm,sold_date"),
        (5, None, None, ""),
        (8, 12, None, ""),
    ]


def test_delivered_files_are_merged_in_file_order(spark, tables, delivered):
    merged_df = sales.merge_sale_files(spark, tables.dir, sale_files=delivered)
    assert rows(merged_df, "line_no", "row_id", "brf") == [
        (1, 5, "x;\ny"),
        (2, 8, None),
        (3, 1, None),
    ]


def test_scraper_files_and_lines_are_numbered_in_order(spark, tables, tmp_path):
    header = ";".join(SCRAPER_LABELS)
    for name, count in {"b": 300, "a": 2}.items():
        lines = [f"{count - i}-/{name}" + ";" * 20 for i in range(count)]
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines, header]))
    merged_df = sales.merge_sale_files(
        spark, tables.dir, sale_files=f"{tmp_path}/*.csv"
    )
    expected = [(1, "2-/a"), (1, "1-/a"), *[(2, f"{300 - i}-/b") for i in range(300)]]
    assert rows(merged_df, "line_no", "file_no", "link") == [
        (i, *line) for i, line in enumerate(expected, 1)
    ]


def test_scraper_lines_are_sorted_only_once(spark, tables, tmp_path, monkeypatch):
    header = ";".join(SCRAPER_LABELS)
    calls = []
    original_ranges = ordering._ranges
    for name, count in {"a": 400, "b": 1, "c": 400}.items():
        lines = [
            f'{i}-/{name};"x\ny"' + ";" * 19 if i % 7 else header for i in range(count)
        ]
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]))
    monkeypatch.setattr(
        ordering,
        "_ranges",
        lambda df, by, within: calls.append(within) or original_ranges(df, by, within),
    )
    merged_df = sales.merge_sale_files(
        spark, tables.dir, sale_files=f"{tmp_path}/*.csv"
    )
    files = [(1, 1, "a"), (402, 3, "c")]
    expected = [
        (first_id + i, file_no, f"{i}-/{name}")
        for first_id, file_no, name in files
        for i in range(400)
        if i % 7
    ]
    assert rows(merged_df, "line_no", "row_id", "file_no", "link") == [
        (i, *line) for i, line in enumerate(expected, 1)
    ]
    assert calls.count(None) == 1


@pytest.fixture
def scrape(tables):
    tables.add(
        "raw_sales",
        *[
            dict(link=link, price="1")
            for link in ("0-/a-1", "10-/a-1", "0-/broken", "odd", "link")
        ],
    )
    tables.add(
        "search_pages",
        dict(
            html=build_search_html(
                ["/a-1", "/broken", "/new", "/missing"], ["2022-11-01"]
            )
        ),
    )
    tables.add(
        "listing_pages",
        dict(listing_path="/a-1", html=build_listing_html(["2"])),
        dict(listing_path="/broken", html=build_listing_html(prices=[])),
        dict(listing_path="/new", html=build_listing_html(["3", "4"])),
        dict(listing_path="/unlisted", html=build_listing_html(["5"])),
    )
    return tables


def test_resume_adds_only_pending_listings_and_is_idempotent(spark, scrape, workspace):
    for _ in range(2):
        assert rows(
            sales.resume_bulk_extract(spark, scrape.dir, workspace.root),
            "origin",
            "link",
            "price",
        ) == [
            ("new", "0-/new", "3"),
            ("new", "1-/new", "4"),
            *[
                ("stored", link, "1")
                for link in ("0-/a-1", "0-/broken", "10-/a-1", "odd")
            ],
        ]


def test_resuming_one_shard_leaves_other_shards_pending(spark, scrape, workspace):
    shard_by_link = dict(rows(crawl.shard_link_list(spark, scrape.dir, workspace.root)))
    for shard_no, expected_count in [
        (shard_by_link["/new"] % 13 + 1, 0),
        (shard_by_link["/new"], 2),
    ]:
        sales_df = sales.resume_bulk_extract(
            spark, scrape.dir, workspace.root, shard_no=shard_no
        )
        assert sales_df.where("origin = 'new'").count() == expected_count


def test_refresh_replaces_whole_listings_and_is_idempotent(spark, scrape, workspace):
    for cutoff in ("2019-07-15", "2022-11-01"):
        assert rows(
            sales.daily_sales_refresh(spark, scrape.dir, workspace.root),
            "origin",
            "link",
            "price",
        ) == [
            ("new", "0-/a-1", "2"),
            ("new", "0-/new", "3"),
            ("new", "1-/new", "4"),
            ("stored", "0-/broken", "1"),
            ("stored", "odd", "1"),
        ]
        assert workspace.last_report("daily_sales_refresh") == {
            "cutoff": cutoff,
            "found": 4,
            "refreshed": 2,
        }


def test_next_scrape_never_starts_before_2000(spark, tables):
    tables.add(
        "raw_sales",
        dict(area=None, sold_date="1999-01-01"),
        dict(area="", sold_date="okänt"),
    )
    start_date = date(2000, 1, 1)
    assert rows(market.latest_sale_dates(spark, tables.dir)) == [
        ("all", "", 1, start_date),
        ("area", "", 1, start_date),
    ]


def test_approx_quartiles_have_at_most_one_percent_rank_error(spark, medium_dir):
    cleaned_sales = sales.clean_sales(spark, medium_dir).fillna({"area": ""}).toPandas()
    profile = market.approx_sales_profile(spark, medium_dir).collect()
    assert len(profile) == 3 * cleaned_sales.area.nunique()
    for row in profile:
        values = cleaned_sales[cleaned_sales.area == row.area][row.column_name].dropna()
        if values.empty:
            assert row[2:] == (0, None, None, None, None, None)
            continue
        assert (row.filled_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert np.sum(values < quartile) <= (probability + 0.01) * len(values) + 1
            assert np.sum(values <= quartile) >= (probability - 0.01) * len(values) - 1


def test_approx_address_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tables
):
    addresses = [
        dict(street_name=f"S{i // 2}", street_no=f"{i % 2}.5") for i in range(80_000)
    ]
    tables.add(
        "raw_sales",
        *addresses,
        dict(sold_date="2020-01-01"),
        dict(sold_date="2020-01-01", street_no="2.9"),
    )
    counts = rows(market.approx_address_counts(spark, tables.dir))
    assert counts == [
        (
            2019,
            80_000,
            pytest.approx(40_000, rel=0.03),
            pytest.approx(80_000, rel=0.03),
        ),
        (2020, 2, 1, 1),
    ]
    tables.add("raw_sales", *addresses[::-3])
    assert [
        row[2:] for row in rows(market.approx_address_counts(spark, tables.dir))
    ] == [row[2:] for row in counts]
