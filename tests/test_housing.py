"""Tests for the housing feature table and its lookups."""

import math
from datetime import date

import pyarrow as pa
import pytest

from featureyard.jobs import crawl, housing, sales
from featureyard.plans.housing import FEATURE_FIELDS
from featureyard.sources.tables import SALE_FIELDS
from tests.support import (
    assert_same_rows,
    collect_column,
    build_listing_html,
    rows,
    run_statement,
    build_search_html,
)


def test_macro_values_are_null_for_months_outside_series_range(spark, tables):
    observations = [
        (date(2022, 9, 21), 1.75),
        (date(2022, 11, 30), 2.5),
        (date(2022, 12, 1), math.nan),
        (None, 9),
    ]
    tables.add(
        "macro_series",
        *[
            dict(series_name="interest_rate", obs_date=day, obs_value=value)
            for day, value in observations
        ],
    )
    tables.add(
        "raw_sales",
        *[
            dict(sold_date=day)
            for day in ("2022-08-31", "2022-09-01", "2022-10-15", "2022-12-01", None)
        ],
    )
    rates = collect_column(
        housing.sales_with_economy(spark, tables.dir), "interest_rate"
    )
    assert rates == [None, 1.75, pytest.approx(2.118852), None, None]


def test_geocoding_uses_first_valid_gazetteer_entry_without_fallback(spark, tables):
    tables.add(
        "gazetteer",
        dict(lat=math.nan),
        dict(lon=None),
        dict(lat=12.3456789),
        dict(lat=59),
        dict(street_no=0, lat=58),
    )
    tables.add(
        "raw_sales",
        {},
        dict(street_no="2.9"),
        dict(street_no="-0.5"),
        dict(street_no="3"),
        dict(street_name="elm"),
    )
    assert rows(housing.geocode_addresses(spark, tables.dir)) == [
        ("Elm", 0, 1, 58, 18.3, True),
        ("Elm", 2, 2, 12.345679, 18.3, True),
        ("Elm", 3, 1, None, None, False),
        ("elm", 2, 1, None, None, False),
    ]


def test_feature_build_scales_exports_reports_and_supports_inverse_scaling(
    spark, tables, workspace
):
    tables.add("gazetteer", {})
    tables.add(
        "raw_sales",
        dict(price="35075000", sqm="900"),
        dict(street_name="Nowhere", price=None),
        dict(floor_text="vind"),
    )
    features_df = housing.build_housing_features(spark, tables.dir, workspace.root)
    assert_same_rows(
        rows(features_df, "row_id", "price", "sqm", "lat", "gdp", "located"),
        [(1, 0.5, 1.0, 0.5, None, True), (2, None, 40 / 790, 0.0, None, False)],
    )
    assert rows(workspace.table("housing_features_csv").read()) == rows(features_df)
    assert rows(
        workspace.table("dropped_sales").read(), "floor_text", "broken_rule"
    ) == [("vind", "unreadable_floor")]
    assert workspace.last_report("build_housing_features")["percent_removed"] == 33
    assert_same_rows(
        rows(housing.restore_sale_units(spark, tables.dir, workspace.root)),
        [
            (1, 2, 800.0, 35_075_000.0, 59.5, 18.3, "35.075.000 SEK"),
            (2, 2, 50.0, None, None, None, None),
        ],
    )


@pytest.fixture
def street(tables):
    tables.add(
        "gazetteer",
        *[dict(street_no=number, lat=58.8 + 0.14 * number) for number in (1, 2, 3)],
    )
    tables.add(
        "raw_sales", *[dict(street_no=number) for number in ("1", "2", "1", "9")]
    )
    tables.add(
        "raw_sales",
        *[
            dict(street_no=number, sold_date="2021-01-01")
            for number in (None, "0", "3")
        ],
    )
    return tables


def test_street_coordinates_use_most_recently_added_address(spark, street):
    points_df = housing.known_address_points(spark, street.dir)
    assert rows(points_df, "point_level", "street_no", "row_id") == [
        ("address", 1, 1),
        ("address", 2, 2),
        ("street", 2, 2),
    ]


def test_daily_build_reuses_coordinates_from_previous_day(spark, street, workspace):
    def build_features(day: int):
        return housing.daily_housing_features(
            spark, street.dir, workspace.root, run_date=date(2023, 1, day)
        )

    first_run_df = build_features(1)
    assert collect_column(first_run_df, "point_source") == ["address"] * 3 + [
        "none",
        "street",
        "street",
        "gazetteer",
    ]
    assert collect_column(first_run_df, "lat") == pytest.approx(
        [0.1, 0.2, 0.1, 0, 0.2, 0.2, 0.3]
    )
    assert workspace.last_report("daily_housing_features")["known_coordinates"] == 5
    assert rows(build_features(1)) == rows(first_run_df)

    street.add("gazetteer", dict(street_no=9))
    assert collect_column(build_features(2), "point_source") == ["address"] * 3 + [
        "gazetteer",
        "street",
        "street",
        "address",
    ]


def test_daily_build_includes_refreshed_sales(spark, tables, workspace):
    tables.add("gazetteer", {})
    tables.add("raw_sales", dict(link="0-/replaced"), dict(link="0-/kept"))
    tables.add(
        "search_pages", dict(html=build_search_html(["/replaced"], ["2022-11-01"]))
    )
    tables.add(
        "listing_pages",
        dict(
            listing_path="/replaced",
            html=build_listing_html(["35 075 000 kr", "150 000 kr"]),
        ),
    )
    sales.daily_sales_refresh(spark, tables.dir, workspace.root)
    features_df = housing.daily_housing_features(spark, tables.dir, workspace.root)
    assert rows(features_df, "row_id", "link") == [
        (2, "0-/kept"),
        (3, "0-/replaced"),
        (4, "1-/replaced"),
    ]
    assert collect_column(features_df, "price")[1:] == [0.5, 0] and set(
        collect_column(features_df, "point_source")
    ) == {"address"}


def test_features_from_pages_match_features_from_sales_file(
    spark, small_dir, tables, workspace
):
    records = (
        crawl.extract_sale_records(spark, small_dir).select(*SALE_FIELDS).toArrow()
    )
    tables.add_file(
        "raw_sales", records.add_column(0, "row_id", pa.array(range(len(records))))
    )
    tables.copy(small_dir, "gazetteer", "macro_series")
    expected = run_statement("build_housing_features", tables.dir).select(
        FEATURE_FIELDS
    )
    assert_same_rows(
        rows(housing.features_from_pages(spark, small_dir, workspace.root)),
        zip(*expected.to_pydict().values()),
    )
    report = workspace.last_report("features_from_pages")
    assert (report["records"], report["kept"]) == (len(records), len(expected))


def test_builds_features_from_extracted_sales_file(spark, small_dir, workspace):
    crawl.extract_sale_records(spark, small_dir, workspace.root)
    (sales_path,) = workspace.table("extracted_sales").paths()
    features_df = housing.build_housing_features(spark, small_dir, sales_csv=sales_path)
    assert rows(features_df.drop("row_id")) == rows(
        housing.features_from_pages(spark, small_dir)
    )
