"""Housing feature engineering, shared by training data and valuation requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.scaling import Bounds, to_decimal_year
from featureyard.functions.text import format_currency
from featureyard.operators.columns import (
    fill_defaults,
    split_codegen_method,
    scale_columns,
    unscale_columns,
)
from featureyard.operators.ordering import number_rows
from featureyard.operators.splits import OrderedSplit
from featureyard.operators.timeseries import enrich_by_month
from featureyard.plans.addresses import geocode
from featureyard.plans.sales import clean_raw_sales, raw_addresses

# Fixed min-max scaling bounds for each numeric column.
BOUNDS = {
    "street_no": Bounds(0, 300),
    "sqm": Bounds(10, 800),
    "rooms": Bounds(1, 20),
    "price": Bounds(150_000, 70_000_000),
    "sold_date": Bounds(2010, 2025),
    "monthly_fee": Bounds(0, 60_000),
    "monthly_cost": Bounds(0, 20_000),
    "floor_no": Bounds(-3, 35),
    "year_built": Bounds(1850, 2023),
    "lat": Bounds(58.8, 60.2),
    "lon": Bounds(17.5, 19.1),
    "gdp": Bounds(505.1, 630.14),
    "unemployment": Bounds(6.36, 8.66),
    "interest_rate": Bounds(-0.5, 2.64),
}
CURRENCY = "SEK"

FEATURE_FIELDS = ("link", "area", "street_name", "brf", "agency", *BOUNDS, "located")
LABEL = "price"
NUMBER_INPUTS = tuple(name for name in BOUNDS if name != LABEL)
CATEGORY_INPUTS = ("street_name", "agency")


def model_inputs(geocoded: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join monthly economic indicators, convert ``sold_date`` to a decimal year, and scale the numeric columns."""
    enriched = enrich_by_month(split_codegen_method(geocoded), indicators, "sold_date")
    return scale_columns(
        enriched.withColumn("sold_date", to_decimal_year(F.col("sold_date"))), BOUNDS
    )


def features_from_geocoded(geocoded: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build scaled features from cleaned, geocoded sales. Missing ``lat`` and ``lon`` values are filled with 0."""
    return fill_defaults(model_inputs(geocoded, indicators), {"lat": 0.0, "lon": 0.0})


def housing_features(
    raw_sales: DataFrame, indicators: DataFrame, points: DataFrame, *keep_cols: str
) -> DataFrame:
    """Transform raw sales into ``keep_cols`` and ``FEATURE_FIELDS``, one row per cleaned sale."""
    geocoded = geocode(
        clean_raw_sales(raw_sales, *keep_cols), points, raw_addresses(raw_sales)
    )
    return features_from_geocoded(geocoded, indicators).select(
        *keep_cols, *FEATURE_FIELDS
    )


def to_original_units(features: DataFrame) -> DataFrame:
    """Unscale the street number, size, price and coordinates, and add a formatted price for reports."""
    unscaled = unscale_columns(
        features.select("row_id", "street_no", "sqm", "price", "lat", "lon", "located"),
        BOUNDS,
    )
    # Round before truncating: floating-point error from scaling can leave a price just below its integer value.
    integer_price = F.round("price", 4).cast("bigint")
    return unscaled.withColumns(
        {
            "street_no": F.bround("street_no").cast("int"),
            "lat": F.when(F.col("located"), F.col("lat")),
            "lon": F.when(F.col("located"), F.col("lon")),
            "price_text": format_currency(integer_price, CURRENCY),
        }
    ).drop("located")


def is_trainable() -> Column:
    """Check that a sale has a price and coordinates. Coordinates clipped to both lower bounds count as missing."""
    return F.col(LABEL).isNotNull() & ((F.col("lat") != 0) | (F.col("lon") != 0))


def training_split(features: DataFrame) -> OrderedSplit:
    """Hold out the last 20% of trainable rows as the test set. Only row ids are sorted to find the boundaries."""
    return OrderedSplit.of(
        number_rows(
            features.filter(is_trainable()).select("row_id"), ["row_id"], "row_no"
        ),
        "row_id",
    )


def training_view(features: DataFrame, split: OrderedSplit) -> DataFrame:
    """Return each row's model inputs, label, ``fold`` and ``split_name``, which is 'unused' if not trainable."""
    split_df = split.assign(
        features.select("row_id", *CATEGORY_INPUTS, *NUMBER_INPUTS, LABEL)
    )
    return split_df.withColumns(
        {
            "split_name": F.when(is_trainable(), F.col("split_name")).otherwise(
                "unused"
            ),
            "fold": F.when(is_trainable(), F.col("fold")),
        }
    )


def split_inputs_and_labels(view: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``training_view`` into input and label DataFrames, both keyed by ``row_id``."""
    return view.drop(LABEL), view.select("row_id", LABEL)
