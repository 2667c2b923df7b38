"""Column expressions for tokenization, word overlap and currency formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Up to this many words, a linear scan per word is cheaper than sorting.
_SHORT_TEXT_THRESHOLD = 64


def words(text: Column) -> Column:
    """Tokenize text on whitespace without normalizing it."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), F.lit(0))


def folded_words(text: Column) -> Column:
    """Lowercase, trim and split on each space. Empty tokens are kept, so null or empty text yields one token."""
    return F.split(
        F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE)), " "
    )


def word_overlap(predicted: Column, actual: Column) -> Column:
    """Return the number of predicted words found in ``actual``, as a truncated percentage of its length.

    Duplicate predicted words are each counted, so the score can exceed 100.
    """
    scan_count = F.size(
        F.filter(predicted, lambda word: F.array_contains(actual, word))
    )
    matches = F.when(F.size(actual) <= _SHORT_TEXT_THRESHOLD, scan_count).otherwise(
        _sort_merge_overlap(predicted, actual)
    )
    return (100 * (matches / F.size(actual))).cast("int")


def _sort_merge_overlap(predicted: Column, actual: Column) -> Column:
    """Count matches by sort-merging ``predicted`` against its intersection with ``actual``. Scales to long texts."""

    def make_state(offset: Column, matches: Column) -> Column:
        return F.struct(offset.alias("passed"), matches.alias("found"))

    def count_matches(intersection: Column) -> Column:
        def merge(acc: Column, word: Column) -> Column:
            is_next = word == F.get(intersection, acc.passed)
            is_duplicate = word == F.get(intersection, acc.passed - 1)
            next_state = F.when(is_next, make_state(acc.passed + 1, acc.found + 1))
            return next_state.when(
                is_duplicate, make_state(acc.passed, acc.found + 1)
            ).otherwise(acc)

        return F.aggregate(
            F.sort_array(predicted), make_state(F.lit(0), F.lit(0)), merge
        ).found

    # The single-element transform evaluates the intersection once per row instead of once per word.
    return F.transform(
        F.array(F.sort_array(F.array_intersect(predicted, actual))), count_matches
    )[0]


def format_currency(amount: Column, currency: str) -> Column:
    """Format an amount with no decimals and dots as thousands separators, e.g. ``3.500.000 SEK``."""
    return F.concat(
        F.translate(F.format_number(amount, 0), ",", "."), F.lit(f" {currency}")
    )
