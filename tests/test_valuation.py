"""Tests for valuation request validation and what-if scenarios using a supplied model."""

import math
from datetime import date, datetime

import pytest

from featureyard.jobs import valuation
from featureyard.models.linear import LinearModel
from tests.support import collect_column, rows


def test_reports_first_validation_error_per_request(spark, tables):
    cases = [
        (dict(street_name="E l-m", street_no=2.9, sqm=800, floor_no=-3), None),
        (dict(street_name=None, sqm=5), "Street name is empty"),
        (dict(street_name="Elm ٣", sqm=5), "Only letters are allowed in street name"),
        (dict(street_no=math.inf, sqm=5), "Street number is too high"),
        (
            dict(sqm=9.9, rooms=None),
            "Size of the apartment in square meters is too low",
        ),
        (dict(rooms=math.nan), "Number of rooms is missing"),
        (dict(street_name="Oak", year_built=None), "Year built is missing"),
        (dict(street_name=" "), "Address not found"),
    ]
    tables.add("gazetteer", {})
    tables.add("valuation_requests", *[request for request, _ in cases])
    validated_df = valuation.validate_requests(spark, tables.dir)
    assert collect_column(validated_df, "error") == [error for _, error in cases]
    assert collect_column(validated_df, "lat") == [59.5] + [None] * 7


def test_scenario_dates_use_day_offsets_from_request_date(spark, tables):
    tables.add("gazetteer", {})
    tables.add(
        "valuation_requests",
        dict(requested_at=datetime(2024, 3, 1, 0, 30)),
        dict(sqm=1),
    )
    assert dict(
        rows(
            valuation.request_date_scenarios(spark, tables.dir),
            "scenario",
            "scenario_date",
        )
    ) == {
        "today": date(2024, 3, 1),
        "in_a_year": date(2025, 3, 1),
        "last_year": date(2023, 3, 2),
        "three_years_ago": date(2021, 3, 2),
        "fixed_date": date(2022, 2, 24),
    }


def test_price_differences_use_currency_units_and_ties_are_labeled_less(spark, tables):
    tables.add("gazetteer", {})
    tables.add("valuation_requests", dict(requested_at=datetime(2022, 2, 24, 23)))
    changes_df = valuation.scenario_price_changes(
        spark, tables.dir, model=LinearModel(0, {"sold_date": 0.15, "gdp": 5})
    )
    annual_change = 0.01 * 69_850_000
    assert rows(changes_df, "scenario", "difference", "verdict") == [
        ("fixed_date", 0, "less"),
        ("in_a_year", pytest.approx(annual_change), "more"),
        ("last_year", pytest.approx(-annual_change), "less"),
        ("three_years_ago", pytest.approx(-3 * annual_change, rel=0.01), "less"),
        ("today", None, None),
    ]
