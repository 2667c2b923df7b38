"""Parse and clean raw scraped sales, and map each row to its listing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label
from featureyard.functions.parsing import blank_to_null, to_date, to_number, without
from featureyard.operators.columns import (
    conform_to_schema,
    fill_defaults,
    split_codegen_method,
    null_count,
    parse_text_columns,
    with_computed_columns,
)
from featureyard.operators.joins import lookup, without_match
from featureyard.operators.ordering import number_rows
from featureyard.operators.profiles import audit_rules
from featureyard.sources.tables import SALE_FIELDS, SALE_FILE_SCHEMA

# Placeholder that source pages show for a missing address.
NO_ADDRESS = "Adresssaknas"
NO_AGENCY = "NoAgency"
# Defaults for missing values.
DEFAULTS = {
    "street_no": 1.0,
    "monthly_fee": 0.0,
    "monthly_cost": 0.0,
    "brf": "NoBRF",
    "agency": NO_AGENCY,
}
# Outlier thresholds. Values equal to a threshold are valid.
MAX_STREET_NO = 300
MAX_FLOOR = 36
MIN_YEAR_BUILT = 1850
MIN_SOLD_DATE = date(2012, 1, 1)
# Hyphens and invisible characters to strip from street names.
STREET_NOISE_CHARS = "-\u00a0\u00ad\u200b\u200c\u2011"
# Scrape start date when no sales have been stored yet.
FIRST_SCRAPE_DATE = date(2000, 1, 1)

CLEAN_FIELDS = (
    "link",
    "area",
    "street_name",
    "street_no",
    "sqm",
    "rooms",
    "price",
    "sold_date",
    "monthly_fee",
    "monthly_cost",
    "floor_no",
    "year_built",
    "brf",
    "agency",
)
# Schema of the sales table maintained by refreshes. Rows extracted from a page include its fetch metadata.
LEDGER_SCHEMA = f"origin string, row_id bigint, {SALE_FILE_SCHEMA}, listing_path string, fetched_at timestamp_ntz, fetch_id bigint"
# Row id mapping for sales extracted from pages. A later fetch may show a different sale under the same link.
SALE_ID_SCHEMA = "link string, fetch_id bigint, row_id bigint"
_PAGE_SALE_KEY = ("link", "fetch_id")


def is_header() -> Column:
    """Match the header rows repeated inside concatenated files."""
    return F.col("link").eqNullSafe("link")


def listing_of(link: Column) -> Column:
    """Extract the path from ``<event index>-<listing path>``, or return null. The path may itself contain hyphens."""
    hyphen_pos = F.instr(link, "-")
    return F.when(hyphen_pos > 0, F.substr(link, hyphen_pos + 1))


def to_floor(text: Column) -> Column:
    """Parse a floor number from text such as ``3 tr`` or ``2½tr``. ``BV`` is the ground floor."""
    stripped = without(text, "tr", " ")
    return F.when(stripped == "BV", 0.0).otherwise(
        to_number(F.replace(stripped, F.lit("½"), F.lit(".5")))
    )


def street_key(street_name: Column) -> Column:
    return without(street_name, *STREET_NOISE_CHARS)


def parse_sales(raw: DataFrame) -> DataFrame:
    """Parse numbers and dates without filling defaults or dropping sales. ``rejected`` names unparseable fields."""
    text_columns = ("link", "area", "street_name", "floor_text", "brf", "agency")
    numeric_columns = (
        "street_no",
        "sqm",
        "rooms",
        "price",
        "asking_price",
        "price_change",
        "monthly_fee",
        "monthly_cost",
        "year_built",
    )
    parsers = {**dict.fromkeys(numeric_columns, to_number), "sold_date": to_date}
    return parse_text_columns(
        blanks_to_nulls(raw.filter(~is_header())).select(
            "row_id", *text_columns, *parsers
        ),
        parsers,
    )


def cleaning_rules() -> dict[str, Column]:
    """Return the rejection rules in priority order. A rejected row is attributed to the first rule it matches."""
    core_columns = (
        "area",
        "street_name",
        "sqm",
        "rooms",
        "price",
        "sold_date",
        "floor_text",
        "year_built",
    )
    return {
        "header": is_header(),
        "no_address": F.col("street_name") == NO_ADDRESS,
        "high_number": F.col("street_no") > MAX_STREET_NO,
        "sparse": null_count(core_columns) >= 2,
        "required": null_count(["floor_text", "year_built"]) > 0,
        "unreadable_floor": F.col("floor_no").isNull(),
        "high_floor": F.col("floor_no") > MAX_FLOOR,
        "built_early": F.col("year_built") < MIN_YEAR_BUILT,
        "sold_early": F.col("sold_date") < MIN_SOLD_DATE,
    }


def validate_sales(raw: DataFrame) -> DataFrame:
    """Parse every row, fill defaults and record the first violated cleaning rule in ``broken_rule``.

    ``has_number`` indicates whether the row had a street number of at least 1 before defaults were applied.
    """
    return _apply_cleaning_rules(_with_validation_columns(raw))


def _with_validation_columns(raw: DataFrame) -> DataFrame:
    numeric_columns = ("street_no", "sqm", "rooms", "price", "year_built")
    validation_columns = {
        **{name: to_number(F.col(name)) for name in numeric_columns},
        "sold_date": to_date(F.col("sold_date")),
        "floor_no": to_floor(F.col("floor_text")),
    }
    return with_computed_columns(raw, validation_columns)


def _apply_cleaning_rules(parsed: DataFrame) -> DataFrame:
    typed = parsed.withColumns(
        {
            **{
                name: blank_to_null(F.col(name))
                for name in (
                    "link",
                    "area",
                    "street_name",
                    "floor_text",
                    "brf",
                    "agency",
                )
            },
            **{
                name: to_number(F.col(name)) for name in ("monthly_fee", "monthly_cost")
            },
            "has_number": F.coalesce(F.col("street_no") >= 1, F.lit(False)),
        }
    )
    return fill_defaults(typed, DEFAULTS).withColumn(
        "broken_rule", first_matching_label(cleaning_rules())
    )


def clean_raw_sales(
    raw: DataFrame, *extra_columns: str, read_whole: bool = False
) -> DataFrame:
    """Return valid sales with ``extra_columns`` followed by ``CLEAN_FIELDS``. Requires no shuffle.

    Set ``read_whole`` when the caller uses every column. Parsing, validation and downstream steps then compile to
    three short codegen methods, which is faster than one long method but prevents column pruning.
    """
    if not read_whole:
        return filter_valid_sales(validate_sales(raw), *extra_columns)
    parsed = _with_validation_columns(raw)
    parsed = parsed.select(
        *[
            name
            for name in parsed.columns
            if name in (*extra_columns, *CLEAN_FIELDS, "floor_text")
        ]
    )
    return split_codegen_method(
        filter_valid_sales(
            _apply_cleaning_rules(split_codegen_method(parsed)), *extra_columns
        )
    )


def filter_valid_sales(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Like ``clean_raw_sales``, but for rows already processed by ``validate_sales``."""
    valid_sales = validated.filter(F.col("broken_rule").isNull())
    return valid_sales.withColumn(
        "street_name", street_key(F.col("street_name"))
    ).select(*extra_columns, *CLEAN_FIELDS)


def raw_addresses(raw: DataFrame) -> DataFrame:
    """Return each row's address as cleaning would normalize it. Reads only two columns, so it is cheap to sample."""
    street_no = F.coalesce(to_number(F.col("street_no")), F.lit(DEFAULTS["street_no"]))
    return raw.select(
        street_key(F.col("street_name")).alias("street_name"),
        street_no.alias("street_no"),
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    return audit_rules(validate_sales(raw), "broken_rule", list(cleaning_rules()))


def sale_dates(raw: DataFrame) -> DataFrame:
    """Return the ``area`` and parsed ``sold_date`` of every sale, including invalid ones."""
    return raw.filter(~is_header()).select(
        "area", to_date(F.col("sold_date")).alias("sold_date")
    )


def high_water_mark(date_column: str) -> Column:
    """Return an aggregate expression for the start date of the next scrape."""
    return F.greatest(F.max(date_column), F.lit(FIRST_SCRAPE_DATE))


def blanks_to_nulls(raw: DataFrame) -> DataFrame:
    """Convert blank strings to null, matching how they are read back from a sales file."""
    return raw.withColumns({name: blank_to_null(F.col(name)) for name in SALE_FIELDS})


def ledger_from_stored(raw: DataFrame) -> DataFrame:
    """Convert raw sales to the initial ledger rows, with origin 'stored'."""
    rows = raw.filter(~is_header()).withColumns(
        {"origin": F.lit("stored"), "listing_path": listing_of(F.col("link"))}
    )
    return conform_to_schema(rows, LEDGER_SCHEMA)


def ledger_from_records(records: DataFrame) -> DataFrame:
    """Convert records extracted from pages to ledger rows, with origin 'new'."""
    return conform_to_schema(records.withColumn("origin", F.lit("new")), LEDGER_SCHEMA)


def allocate_row_ids(ledger: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return new ``id_mapping`` rows that assign the next ids to unmapped extracted sales, in sale date order."""
    (max_id,) = id_mapping.agg(F.max("row_id")).first()
    extracted_sales = ledger.filter(F.col("row_id").isNull()).select(
        *_PAGE_SALE_KEY, "sold_date"
    )
    numbered = number_rows(
        without_match(extracted_sales, id_mapping, _PAGE_SALE_KEY),
        ["sold_date", "link"],
        "row_id",
    )
    return conform_to_schema(
        numbered.withColumn("row_id", F.col("row_id") + (max_id or 0)), SALE_ID_SCHEMA
    )


def with_all_row_ids(ledger: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Fill in ``row_id`` from ``id_mapping`` for rows extracted from pages."""
    is_new = F.col("row_id").isNull()
    return ledger.filter(~is_new).unionByName(
        lookup(ledger.filter(is_new).drop("row_id"), id_mapping, _PAGE_SALE_KEY)
    )
