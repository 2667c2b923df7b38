"""Extract headings, facts and past sales from stored listing pages.

Python only extracts the raw text, once per page. All cleaning and validation rules are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label
from featureyard.functions.parsing import (
    blank_to_null,
    first_digits,
    to_number,
    without,
)
from featureyard.kernels.markup import Element, Page
from featureyard.operators.columns import split_codegen_method, parse_text_columns
from featureyard.plans.pages import FETCH_ORDER, parse_current_pages, parse_all_fetches
from featureyard.plans.sales import to_floor
from featureyard.sources.tables import SALE_FIELDS

PAGE_KEY = ("listing_path",)
# Maps each output column to its fact names on the page.
FACT_NAMES = {
    "price": ("Slutpris", "Sista bud"),
    "asking_price": ("Utropspris",),
    "price_change": ("Prisutveckling",),
    "monthly_fee": ("Avgift",),
    "monthly_cost": ("Driftskostnad",),
    "dwelling_type": ("Bostadstyp",),
    "floor_text": ("Våning",),
    "year_built": ("Byggår",),
    "brf": ("BRF",),
    "energy_class": ("Energiklass",),
}
# Fact names that are known and deliberately not extracted.
IGNORED_FACTS = (
    "Dagar till salu",
    "Slutpris/m²",
    "Storlek",
    "Tomtstorlek",
    "Upplåtelseform",
    "Sidvisningar",
    "Dagar som snart till salu",
    "Biarea",
    "Boendekostnad",
    "Kvadratmeterpris",
    "Såld eller borttagen",
)

_PAGE_SCHEMA = """page struct<
    address: string,
    subheads: array<string>,
    facts: array<struct<name: string, value: string, href: string>>,
    sales: array<struct<price: string, day: string, agency: string>>
>"""


class ListingMarkup(NamedTuple):
    """CSS selectors for the parts of a listing page, each in ``tag.class`` form."""

    address: str = "h1.address"
    subhead: str = "h4.sub"
    fact_box: str = "div.facts"
    fact: str = "div.fact"
    fact_name: str = "div.name"
    fact_value: str = "div.val"
    sale: str = "div.sale"
    sale_price: str = "span.price"
    sale_day: str = "span.day"
    sale_agency: str = "span.agency"

    def facts_only(self) -> ListingMarkup:
        """Return a copy with empty heading and sale selectors, so their text is neither extracted nor shuffled."""
        return self._replace(address="", subhead="", sale="")

    def read(self, html: str | None) -> dict:
        page = Page(html)
        fact_boxes = page.select(self.fact_box)
        sale_fields = (self.sale_price, self.sale_day, self.sale_agency)
        return {
            "address": page.first_text(self.address),
            "subheads": list(map(page.text, page.select(self.subhead))),
            "facts": list(self._facts(page, fact_boxes[0])) if fact_boxes else None,
            "sales": [
                tuple(page.first_text(field, sale) for field in sale_fields)
                for sale in page.select(self.sale)
            ],
        }

    def _facts(
        self, page: Page, fact_box: Element
    ) -> Iterator[tuple[str, str, str | None]]:
        for fact in page.select(self.fact, fact_box):
            name = page.first_text(self.fact_name, fact)
            value = page.first_text(self.fact_value, fact)
            if name is not None and value is not None:
                anchors = page.select("a", fact)
                yield name, value, anchors[0].href if anchors else None


def parse_fetches(
    listing_pages: DataFrame, markup: ListingMarkup = ListingMarkup()
) -> DataFrame:
    """Parse every successful fetch into the ``page`` struct used by the rest of this module."""
    return _compact_pages(
        parse_all_fetches(listing_pages, PAGE_KEY, _PAGE_SCHEMA, markup.read)
    )


def parse_latest(
    listing_pages: DataFrame, markup: ListingMarkup, only: DataFrame | None = None
) -> DataFrame:
    """Parse each listing's latest successful fetch, optionally limited to the materialized keys in ``only``."""
    return parse_current_pages(
        listing_pages,
        PAGE_KEY,
        _PAGE_SCHEMA,
        markup.read,
        only,
        condense=_compact_pages,
    )


def parse_current(
    listing_pages: DataFrame, markup: ListingMarkup = ListingMarkup()
) -> DataFrame:
    """Return the current parsed ``page`` for each ``listing_path``."""
    return parse_latest(listing_pages, markup).drop(*FETCH_ORDER)


def with_headers(parsed: DataFrame) -> DataFrame:
    """Add street, number, size, rooms and area. If a heading fails to parse, ``error`` names it and all are null."""
    address = F.col("page.address")
    # Sizes use a decimal comma ("54,5 m², 2 rum"), so split only on a comma followed by a space.
    size_and_rooms = F.split(F.get("page.subheads", 0), ", ")
    type_and_area = F.split(F.get("page.subheads", 1), ",")
    error = first_matching_label(
        {
            "address": address.isNull(),
            "size": F.get(size_and_rooms, 1).isNull(),
            "area": F.size(type_and_area) == 1,
        }
    )
    fields = {
        "street_name": without(F.replace(address, first_digits(address)), "-", " "),
        "street_no": first_digits(address),
        "sqm": first_digits(F.get(size_and_rooms, 0)),
        "rooms": first_digits(F.get(size_and_rooms, 1)),
        "area": without(F.get(type_and_area, 1), " "),
    }
    valid_fields = {
        name: blank_to_null(F.when(F.col("error").isNull(), text))
        for name, text in fields.items()
    }
    return (
        parsed.withColumn("error", error)
        .withColumns(valid_fields)
        .select(*parsed.columns, *fields, "error")
    )


def with_facts(parsed: DataFrame) -> DataFrame:
    """Keep the pages that have a fact box, and add one string column per fact, without units."""
    return parsed.filter(F.col("page.facts").isNotNull()).select("*", "page.facts.*")


def _compact_pages(parsed: DataFrame) -> DataFrame:
    """Reduce the name-value pairs, which make up most of a parsed page, to the fields used downstream.

    ``page.facts`` gets one field per fact column, and stays null without a fact box. ``page.unknown_names`` lists
    the facts that are neither extracted nor ignored.
    """
    fact_cols = _fact_columns()
    known_names = [
        *IGNORED_FACTS,
        *[name for names in FACT_NAMES.values() for name in names],
    ]
    page = F.struct(
        "page.address",
        "page.subheads",
        "page.sales",
        F.when(F.col("page.facts").isNotNull(), F.struct(*fact_cols)).alias("facts"),
        F.filter("page.facts.name", lambda name: ~name.isin(known_names)).alias(
            "unknown_names"
        ),
    )
    return parsed.withColumns(fact_cols).select(
        *PAGE_KEY, *FETCH_ORDER, page.alias("page")
    )


def _fact_columns() -> dict[str, Column]:
    raw_values = {
        column: _last_fact(names)["value"] for column, names in FACT_NAMES.items()
    }
    columns = {
        "price": _clean_price_text(raw_values["price"]),
        "asking_price": _clean_price_text(raw_values["asking_price"]),
        "price_change": without(
            F.substring_index(raw_values["price_change"], "(", 1), "±", "kr", " "
        ),
        "monthly_fee": without(raw_values["monthly_fee"], " ", "kr/mån"),
        "monthly_cost": without(raw_values["monthly_cost"], " ", "kr/mån"),
        **{
            name: raw_values[name]
            for name in ("dwelling_type", "floor_text", "year_built", "brf")
        },
        "brf_link": _last_fact(FACT_NAMES["brf"])["href"],
        "energy_class": raw_values["energy_class"],
    }
    return {name: blank_to_null(text) for name, text in columns.items()}


def _last_fact(names: tuple[str, ...]) -> Column:
    """Return the page's last fact matching any of ``names``. Searching by position avoids a codegen fallback."""
    reverse_positions = [
        F.nullif(F.array_position(F.reverse("page.facts.name"), name), F.lit(0))
        for name in names
    ]
    return F.try_element_at(
        "page.facts", -F.array_min(F.array(*reverse_positions)).cast("int")
    )


def _clean_price_text(text: Column) -> Column:
    return without(text, " ", "kr")


def parse_amounts(parsed: DataFrame) -> DataFrame:
    """Parse the numeric facts, with ``rejected`` naming those that failed to parse."""
    numeric_cols = (
        "price",
        "asking_price",
        "price_change",
        "monthly_fee",
        "monthly_cost",
        "year_built",
    )
    facts = with_facts(parsed).select(
        "listing_path", *numeric_cols, F.col("floor_text").alias("floor_no")
    )
    return parse_text_columns(
        facts, {**dict.fromkeys(numeric_cols, to_number), "floor_no": to_floor}
    )


def unknown_facts(parsed: DataFrame) -> DataFrame:
    """Summarize fact names that are neither extracted nor ignored, which indicate schema drift in the pages."""
    facts = parsed.select(
        "listing_path", F.explode("page.unknown_names").alias("fact_name")
    )
    return facts.groupBy("fact_name").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("listing_path").alias("listings"),
        F.min("listing_path").alias("example_path"),
    )


def sale_records(parsed: DataFrame) -> DataFrame:
    """Explode each page into one row per past sale, with ``event_index`` and the columns of a sales file.

    A sale inherits the listing's fields, but its own price always takes precedence, even if blank. The asking
    price and price change apply only to the latest sale, so they are null for older ones.
    """
    listings = with_headers(split_codegen_method(with_facts(parsed)))
    sales = listings.select(
        "*", F.posexplode("page.sales").alias("event_index", "sale")
    )
    is_latest = F.col("event_index") == 0
    records = sales.withColumns(
        {
            "link": F.concat_ws("-", "event_index", "listing_path"),
            "price": blank_to_null(_clean_price_text(F.col("sale.price"))),
            "sold_date": blank_to_null(F.col("sale.day")),
            "agency": blank_to_null(F.col("sale.agency")),
            "asking_price": F.when(is_latest, F.col("asking_price")),
            "price_change": F.when(is_latest, F.col("price_change")),
            "price_per_sqm": F.lit(None).cast("string"),
            "days_listed": F.lit(None).cast("string"),
        }
    )
    return records.select(*parsed.drop("page").columns, "event_index", *SALE_FIELDS)


def no_records_reason() -> Column:
    """Return the reason a parsed page produces no sale records, or null if it produces any."""
    return first_matching_label(
        {
            "no_facts": F.col("page.facts").isNull(),
            "no_sales": F.size("page.sales") == 0,
        }
    )


def unusable_pages(listing_pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return listings that produce no records, each with a ``reason``: 'fetch_failed', 'no_facts' or 'no_sales'."""
    fetch_status = listing_pages.groupBy("listing_path").agg(
        F.bool_or(F.col("http_status") == 200).alias("fetched")
    )
    failed = fetch_status.filter(~F.col("fetched")).select(
        "listing_path", F.lit("fetch_failed").alias("reason")
    )
    return failed.unionByName(
        parsed.select("listing_path", no_records_reason().alias("reason")).dropna()
    )
