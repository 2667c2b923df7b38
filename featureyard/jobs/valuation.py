"""Jobs that process property valuation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.functions.text import format_currency
from featureyard.jobs.housing import (
    read_macro_indicators,
    read_gazetteer_points,
    load_or_build_features,
)
from featureyard.jobs.price_models import load_price_models
from featureyard.models.linear import LinearModel
from featureyard.operators.keyed import union_tables
from featureyard.operators.ordering import top_categories
from featureyard.plans import valuation
from featureyard.plans.housing import CURRENCY
from featureyard.plans.sales import NO_AGENCY
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.tables import read_table
from featureyard.workspace import Workspace

# Heuristic linear model over the scaled inputs, for what-if runs that need no trained model.
BASELINE_RULE = LinearModel(
    0.01, {"sqm": 0.9, "sold_date": 0.02, "interest_rate": -0.01}
)


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.validate(
        read_table(spark, data_dir, "valuation_requests"),
        read_gazetteer_points(spark, data_dir),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every valuation request, report its first error, and geocode the valid requests."""
    return _read_validated_requests(spark, data_dir).select(
        "request_id", "error", "street_key", "lat", "lon"
    )


def request_date_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid request into five sale-date scenarios with the price model's input features."""
    return valuation.build_scenario_inputs(
        _read_validated_requests(spark, data_dir),
        read_macro_indicators(spark, data_dir),
    )


def scenario_price_changes(
    spark: SparkSession, data_dir: str, *, model: valuation.PriceModel = BASELINE_RULE
) -> DataFrame:
    """Price each valid request at five dates with a supplied model, and compare each price with today's."""
    return valuation.compute_price_changes(
        _read_validated_requests(spark, data_dir),
        read_macro_indicators(spark, data_dir),
        model,
    )


def value_properties(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    numeric_version: int | None = None,
    stack_version: int | None = None,
) -> DataFrame:
    """Price every request at five dates with the registered model it specifies; invalid requests return their error."""
    workspace = Workspace(spark, work_dir)
    models, requests_df, macro_df = run_concurrently(
        spark,
        [
            lambda: load_price_models(
                workspace,
                data_dir,
                {"numeric": numeric_version, "stack": stack_version},
            ),
            lambda: checkpoint(_read_validated_requests(spark, data_dir)),
            lambda: checkpoint(read_macro_indicators(spark, data_dir)),
        ],
    )
    requested_model = F.when(F.col("use_stack"), "stack").otherwise("numeric")

    def predict_prices(name: str) -> DataFrame:
        priced_df = valuation.with_predicted_price(
            valuation.build_scenario_inputs(
                requests_df.filter(requested_model == name), macro_df
            ),
            models[name],
        )
        return priced_df.select(
            "request_id",
            "scenario",
            "scenario_date",
            F.lit(name).alias("model_name"),
            F.col("price").cast("bigint"),
        )

    predictions_df = union_tables([predict_prices(name) for name in models])
    priced_df = predictions_df.withColumn(
        "price_text", format_currency(F.col("price"), CURRENCY)
    )
    valuations_df, rejected_df = run_concurrently(
        spark,
        [
            lambda: workspace.table("valuations").publish(
                valuation.compare_with_today(priced_df)
            ),
            lambda: workspace.table("rejected_requests").publish(
                valuation.get_rejected_requests(requests_df)
            ),
        ],
    )
    return valuations_df.unionByName(rejected_df, allowMissingColumns=True)


def recommend_agencies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    stack_version: int | None = None,
    listed: int = 20,
    places: int = 5,
) -> DataFrame:
    """Rank the top ``listed`` agencies by predicted price per stacked-model request, and keep the best ``places``."""
    workspace = Workspace(spark, work_dir)
    model = load_price_models(workspace, data_dir, {"stack": stack_version})["stack"]
    agency_sales_df = load_or_build_features(workspace, data_dir).filter(
        F.col("agency") != NO_AGENCY
    )
    top_agencies = sorted(
        top_categories(agency_sales_df, "agency", listed)
        .select("place", "agency")
        .collect()
    )
    requests_df = _read_validated_requests(spark, data_dir).filter("use_stack")
    today_df = valuation.build_scenario_inputs(
        requests_df, read_macro_indicators(spark, data_dir), [valuation.TODAY]
    )
    return valuation.rank_agencies(
        today_df, [agency for _, agency in top_agencies], model, places
    )


JOBS = (
    validate_requests,
    request_date_scenarios,
    scenario_price_changes,
    value_properties,
    recommend_agencies,
)
