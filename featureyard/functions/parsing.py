"""Strict parsers for scraped text. Malformed input returns null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept surrounding whitespace, exponents, 'NaN' and dates without a day.
_NUMBER = r"\A[+-]?(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)\z"
_COUNT = r"\A[0-9]{1,9}\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST_TIME = (
    r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4}), ([0-9]{2}:[0-9]{2}:[0-5][0-9])\z"
)


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def without(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def first_digits(text: Column) -> Column:
    """Extract the first sequence of ASCII digits, or an empty string if there is none."""
    return F.regexp_extract(text, "[0-9]+", 0)


def to_number(text: Column) -> Column:
    """Parse a plain decimal number with an optional sign as a double."""
    return F.when(text.rlike(_NUMBER), text.cast("double"))


def to_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer."""
    return F.when(text.rlike(_COUNT), text.cast("int"))


def to_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_month_first_time(text: Column) -> Column:
    """Parse a valid ``MM/dd/yyyy, HH:mm:ss`` timestamp as ``timestamp_ntz``, independent of the session time zone."""
    iso = F.regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4")
    return F.when(text.rlike(_MONTH_FIRST_TIME), iso.try_cast("timestamp_ntz"))


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. The upper bound excludes NaN, which sorts above infinity."""
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def nullify_non_finite(number: Column) -> Column:
    return F.when(is_finite(number), number)
