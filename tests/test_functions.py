"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from featureyard.functions import parsing, text
from featureyard.functions.choices import recode
from featureyard.functions.scaling import Bounds, to_decimal_year
from featureyard.plans import sales
from featureyard.session import create_local_df
from tests.support import collect_column


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, input_type: str = "string"):
        input_df = create_local_df(
            spark, enumerate(expected), f"place int, value {input_type}"
        ).repartition(1)
        assert (
            dict(
                zip(
                    expected,
                    collect_column(
                        input_df.withColumn("value", column_fn(F.col("value"))), "value"
                    ),
                )
            )
            == expected
        )

    return assert_outputs


def test_to_number_accepts_only_plain_decimals(check):
    invalid_values = [
        "",
        " 1",
        "1 ",
        "1\n",
        "1.",
        "1e3",
        "1d",
        "NaN",
        "Infinity",
        "0x1F",
        "1,5",
        "--1",
        "1.2.3",
        "+",
        ".",
        "٣",
    ]
    check(
        parsing.to_number,
        {
            "12": 12,
            "12.0": 12,
            "-.5": -0.5,
            "+007": 7,
            None: None,
            **dict.fromkeys(invalid_values),
        },
    )


def test_to_number_validates_long_digit_strings_in_full(check):
    check(
        parsing.to_number,
        {"0" * 200_000 + "x": None, "0" * 200_000 + "1": 1, "9" * 25: 1e25},
    )


def test_to_count_accepts_at_most_nine_digits(check):
    check(
        parsing.to_count,
        {
            "007": 7,
            "999999999": 999_999_999,
            **dict.fromkeys(["1234567890", "-1", "1.0", "1\n", ""]),
        },
    )


def test_to_date_accepts_only_valid_complete_iso_dates(check):
    invalid_values = [
        "2021-02-29",
        "2023-13-01",
        "2020-1-05",
        "2020-01",
        " 2020-01-05",
        "2020-01-05T",
        "0000-01-01",
    ]
    check(
        parsing.to_date,
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid_values)},
    )


def test_timestamp_parsing_is_strict_and_timezone_naive(check):
    invalid_values = [
        "02/30/2023, 10:00:00",
        "01/02/2023, 24:00:00",
        "01/02/2023, 10:00:60",
        "1/2/2023, 10:00:00",
    ]
    dst_gap_case = {"03/12/2023, 02:30:00": datetime(2023, 3, 12, 2, 30)}
    check(
        parsing.to_month_first_time,
        {**dst_gap_case, "2023-01-02 10:00:00": None, **dict.fromkeys(invalid_values)},
    )


def test_is_finite_is_false_for_null_nan_and_infinity(check):
    check(
        parsing.is_finite,
        {1e308: True, **dict.fromkeys([None, math.nan, math.inf, -math.inf], False)},
        "double",
    )


def test_to_floor_parses_floor_text(check):
    invalid_cases = dict.fromkeys(["bv", "1,5 tr", "2 av 5", "tr", None])
    check(
        sales.to_floor,
        {"BV": 0, "3 tr": 3, "2½tr": 2.5, "½tr": 0.5, "-1": -1, **invalid_cases},
    )


def test_listing_path_is_extracted_after_first_hyphen(check):
    check(
        sales.listing_of,
        {"0-/a": "/a", "12-/new-build-7": "/new-build-7", "link": None, "3-": ""},
    )


def test_street_key_removes_only_hyphens_and_invisible_characters(check):
    check(
        sales.street_key,
        {"A-b\u00a0c\u00add\u200be\u200cf\u2011g": "Abcdefg", " Å ": " Å ", "-": ""},
    )


def test_scaling_clips_and_preserves_null(check):
    check(
        Bounds(10, 800).scale,
        {5: 0, 405: 0.5, 900: 1, math.inf: 1, None: None},
        "double",
    )


def test_decimal_year_is_offset_one_month_forward(check):
    check(
        lambda date_col: F.round(to_decimal_year(date_col), 6),
        {date(2020, 7, 15): 2020.624429, date(2022, 12, 31): 2023.084932},
        "date",
    )


def test_format_currency_adds_thousands_separators_and_currency_code(check):
    expected = {
        35_075_000: "35.075.000 SEK",
        999: "999 SEK",
        -123_456: "-123.456 SEK",
        None: None,
    }
    check(lambda amount: text.format_currency(amount, "SEK"), expected, "bigint")


def test_recode_matches_exactly(check):
    check(
        lambda value: recode(value, {"male": 0, "female": 1}),
        {"female": 1, "Male": None, "male ": None, None: None},
    )


def test_words_splits_on_unicode_whitespace(check):
    check(
        text.words,
        {
            " Ja,\u00a0ja\n\tnej\u3000": ["Ja,", "ja", "nej"],
            "a\u200bb": ["a\u200bb"],
            " ": [],
        },
    )


def test_folded_words_preserves_empty_tokens(check):
    check(
        text.folded_words,
        {
            "\u00a0JÅ  a\tb\n": ["jå", "", "a\tb"],
            "ΟΔΟΣ": ["οδος"],
            "": [""],
            None: [""],
        },
    )
