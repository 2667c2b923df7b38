"""Report tests with manually calculated expected values."""

import math
from datetime import date

import pytest

from featureyard.jobs import housing, market
from featureyard.plans import addresses
from featureyard.session import create_local_df
from featureyard.sources.tables import read_table
from tests.support import assert_same_rows, collect_column, rows


def test_year_built_counts_and_gaussian_kde(spark, tables):
    tables.add(
        "raw_sales",
        *[
            dict(year_built=year)
            for year in ("1900", "1900.0", "1900", "1980", "1849", None)
        ]
    )
    assert dict(rows(market.year_built_counts(spark, tables.dir))) == {1900: 3, 1980: 1}
    bins = rows(market.year_built_distribution(spark, tables.dir))
    # The sample standard deviation is 40, and the first bin's midpoint is 1 and 79 years from the values.
    bandwidth = 40 * 4**-0.2
    density = (
        3 * math.exp(-0.5 / bandwidth**2) + math.exp(-0.5 * (79 / bandwidth) ** 2)
    ) / (4 * bandwidth * math.sqrt(math.tau))
    assert bins[0] == (0, 1900, 1902, 3, pytest.approx(density))
    assert [row[3] for row in bins] == [3, *[0] * 38, 1]


def test_negligible_density_is_reported_as_zero(spark, tables):
    tables.add("raw_sales", *[dict(year_built="1900")] * 99, dict(year_built="1980"))
    # The kernel bandwidth is 3.185 years, giving a density of 4.5e-11 at a distance of 21 years and 5.9e-13 at 23.
    density = collect_column(
        market.year_built_distribution(spark, tables.dir), "density"
    )
    assert density[10] * 1e11 == pytest.approx(4.5, rel=0.02) and density[11] == 0


def test_coordinate_audit_counts_sales_by_coordinate_source(spark, tables):
    tables.add("gazetteer", {}, dict(street_no=4))
    tables.add(
        "raw_sales",
        {},
        *[
            dict(street_no=number, sold_date="2021-01-01")
            for number in ("2", None, "4", "6")
        ]
    )
    assert rows(housing.coordinate_audit(spark, tables.dir)) == [
        ("North", 5, 2, 1, 1, 1, 0.6)
    ]


def test_only_unresolved_addresses_are_looked_up_in_gazetteer(spark, tables):
    tables.add("gazetteer", *[dict(street_no=number) for number in (1, 2, 3)])
    requested_df = create_local_df(
        spark,
        [("Elm", 1), ("Elm", 2.5), ("Elm", 2)],
        "street_name string, street_no double",
    )
    resolved_df = create_local_df(
        spark, [("Elm", 1)], "street_name string, house_no bigint"
    )
    assert collect_column(
        addresses.lookup_unresolved_points(
            read_table(spark, tables.dir, "gazetteer"), requested_df, resolved_df
        ),
        "house_no",
    ) == [2]


def test_only_south_west_corner_is_treated_as_missing_coordinates(spark, tables):
    tables.add(
        "gazetteer",
        dict(street_no=1, lat=58, lon=17),
        dict(street_no=2, lat=58),
        dict(street_no=3, lon=17),
    )
    tables.add("raw_sales", *[dict(street_no=number) for number in "1234"])
    split_df = housing.housing_training_split(spark, tables.dir)
    assert rows(split_df, "row_id", "row_no", "split_name", "fold") == [
        (2, 1, "train", 0),
        (3, 2, "test", None),
    ]


def test_monthly_change_below_threshold_is_reported_as_zero(spark, tables):
    prices = {
        "2019-01-05": "1000",
        "2019-02-05": "1000.0009",
        "2019-03-05": "1000.0029",
        "2019-05-05": "1061.0029",
    }
    tables.add(
        "raw_sales",
        *[dict(sold_date=day, price=price, sqm="1") for day, price in prices.items()]
    )
    assert_same_rows(
        rows(
            market.street_monthly_prices(spark, tables.dir),
            "month_start",
            "sale_count",
            "month_change",
        ),
        zip(
            [date(2019, month, 1) for month in range(1, 6)],
            [1, 1, 1, 0, 1],
            [0.0, 0.0, 0.002, 31.0, 30.0],
        ),
    )
