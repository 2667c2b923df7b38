"""Property valuation requests: validation, what-if scenarios and price comparison.

Windows are partitioned by request, so each partition holds only one row per scenario.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label
from featureyard.functions.parsing import blank_to_null, without
from featureyard.plans.addresses import geocode
from featureyard.plans.housing import (
    BOUNDS,
    CATEGORY_INPUTS,
    LABEL,
    NUMBER_INPUTS,
    model_inputs,
)
from featureyard.plans.sales import NO_AGENCY, street_key

# Numeric form fields in validation order, mapped to the labels used in error messages.
FORM_LABELS = {
    "street_no": "Street number",
    "sqm": "Size of the apartment in square meters",
    "rooms": "Number of rooms",
    "monthly_fee": "Monthly fee",
    "monthly_cost": "Monthly operating cost",
    "floor_no": "Floor",
    "year_built": "Year built",
}
TODAY = "today"
# Sale date for each scenario: either an offset in days from the request date, or a fixed date.
SCENARIOS = {
    TODAY: 0,
    "in_a_year": 365,
    "last_year": -365,
    "three_years_ago": -1095,
    "fixed_date": date(2022, 2, 24),
}


class PriceModel(Protocol):
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled price as ``prediction``."""


def validate(requests: DataFrame, address_points: DataFrame) -> DataFrame:
    """Add each request's first validation ``error`` and ``street_key``, plus ``lat`` and ``lon`` if it is valid."""
    street = F.col("street_name")
    error_conditions = {
        "Street name is empty": blank_to_null(street).isNull(),
        "Only letters are allowed in street name": street.rlike(r"\p{Nd}"),
    }
    for name, label in FORM_LABELS.items():
        error_conditions[f"{label} is missing"] = F.col(name).isNull() | F.isnan(name)
        error_conditions[f"{label} is too low"] = F.col(name) < BOUNDS[name].lo
        error_conditions[f"{label} is too high"] = F.col(name) > BOUNDS[name].hi

    validated = requests.withColumns(
        {
            "error": first_matching_label(error_conditions),
            "street_name": street_key(without(street, " ")),
        }
    )
    error = F.coalesce("error", F.when(~F.col("located"), "Address not found"))
    coordinates = {name: F.when(error.isNull(), F.col(name)) for name in ("lat", "lon")}
    geocoded = geocode(validated, address_points, addresses_like=validated).withColumns(
        {"error": error, **coordinates}
    )
    return geocoded.withColumnRenamed("street_name", "street_key")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.dropna(subset="error").select(
        "request_id", F.lit("rejected").alias("scenario"), "error"
    )


def build_scenario_inputs(
    validated: DataFrame,
    economy: DataFrame,
    scenario_names: Sequence[str] = tuple(SCENARIOS),
) -> DataFrame:
    """Build one row of model inputs per valid request and scenario, using the same preprocessing as training."""

    def build_scenario_struct(name: str) -> Column:
        date_or_offset = SCENARIOS[name]
        scenario_date = (
            F.lit(date_or_offset)
            if isinstance(date_or_offset, date)
            else F.date_add(F.col("requested_at").cast("date"), date_or_offset)
        )
        return F.struct(
            F.lit(name).alias("scenario"), scenario_date.alias("scenario_date")
        )

    valid_requests = validated.filter(F.col("error").isNull()).withColumnRenamed(
        "street_key", "street_name"
    )
    scenario_rows = valid_requests.fillna({"agency": NO_AGENCY}).select(
        "*", F.inline(F.array(*map(build_scenario_struct, scenario_names)))
    )
    inputs = model_inputs(
        scenario_rows.withColumn("sold_date", F.col("scenario_date")), economy
    )
    return inputs.select(
        "request_id", "scenario", "scenario_date", *CATEGORY_INPUTS, *NUMBER_INPUTS
    )


def with_predicted_price(inputs: DataFrame, model: PriceModel) -> DataFrame:
    """Add the predicted ``price``, scaled back to currency units."""
    return (
        model.transform(inputs)
        .withColumn("price", BOUNDS[LABEL].unscale(F.col("prediction")))
        .drop("prediction")
    )


def compare_with_today(predictions: DataFrame) -> DataFrame:
    """Add the ``difference`` from the request's price today and a ``verdict``. Both are null for today's row."""
    is_today = F.col("scenario") == TODAY
    price_today = F.max(F.when(is_today, F.col("price"))).over(
        Window.partitionBy("request_id")
    )
    compared = predictions.withColumn(
        "difference", F.when(~is_today, F.col("price") - price_today)
    )
    return compared.withColumn(
        "verdict",
        first_matching_label({"more": F.col("difference") > 0, "less": ~is_today}),
    )


def compute_price_changes(
    validated: DataFrame, economy: DataFrame, model: PriceModel
) -> DataFrame:
    """Predict each valid request's price for every scenario and compare it with today's price."""
    predictions = with_predicted_price(build_scenario_inputs(validated, economy), model)
    return compare_with_today(
        predictions.select("request_id", "scenario", "scenario_date", "price")
    )


def rank_agencies(
    today_inputs: DataFrame, agencies: Sequence[str], model: PriceModel, top_n: int
) -> DataFrame:
    """Rank agencies by predicted price per request and recommend the ``top_n``. Ties go to the agency listed later."""
    exploded_agencies = F.posexplode(F.lit(list(agencies)).cast("array<string>")).alias(
        "position", "agency"
    )
    predictions = with_predicted_price(
        today_inputs.drop("agency").select("*", exploded_agencies), model
    )
    request_window = Window.partitionBy("request_id")
    ranked = predictions.select(
        "request_id", "agency", (F.col("position") + 1).alias("list_no"), "price"
    ).withColumns(
        {
            "above_mean": F.col("price") - F.avg("price").over(request_window),
            "place": F.row_number().over(
                request_window.orderBy(F.desc("price"), F.desc("list_no"))
            ),
        }
    )
    return ranked.withColumn("recommended", F.col("place") <= top_n)
