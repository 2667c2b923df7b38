"""Passenger feature engineering: categorical encoding, age imputation and feature table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label, recode
from featureyard.functions.parsing import nullify_non_finite
from featureyard.models.forests import ForestParams, ForestRegressor
from featureyard.operators.joins import lookup, with_match
from featureyard.operators.splits import random_split

# Map each accepted spelling of a category to its numeric code.
SEX_CODES = {"male": 0, "0": 0, "female": 1, "1": 1}
PORT_CODES = {
    "S": 0,
    "Southampton": 0,
    "0": 0,
    "C": 1,
    "Cherbourg": 1,
    "1": 1,
    "Q": 2,
    "Queenstown": 2,
    "2": 2,
}
CLASS_CODES = {"First": 1, "Second": 2, "Third": 3}
OUTCOMES = {0: "Died", 1: "Survived"}

LABEL = "survived"
INPUTS = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")
AGE_INPUTS = tuple(name for name in INPUTS if name != "age")
# Feature tables are keyed by the label and all features, so passengers with identical values share one row.
FEATURE_KEY = (LABEL, *INPUTS)
AGE_COUNTS = ("known_ages", "imputed_ages")
TEST_FRACTION = 0.25


def encode(passengers: DataFrame) -> DataFrame:
    """Return ``passenger_id``, the numerically encoded ``FEATURE_KEY`` columns, ``error`` and ``exact_age``.

    ``error`` names the first invalid input. A missing age or label is not an error: the age can be imputed and the
    label is the prediction target.
    """
    encoded = passengers.withColumns(
        {
            LABEL: F.when(F.col(LABEL).isin(*OUTCOMES), F.col(LABEL)),
            "sex": recode(F.col("sex"), SEX_CODES),
            "age": F.bround(nullify_non_finite(F.col("age"))).try_cast("int"),
            "exact_age": F.col("age"),
            "fare": nullify_non_finite(F.col("fare")),
            "embarked": recode(F.col("embarked"), PORT_CODES),
        }
    )
    error = first_matching_label(
        {
            name: F.col(name).isNull()
            for name in ("embarked", "sex", "pclass", "sibsp", "parch", "fare")
        }
    )
    return encoded.select(
        "passenger_id", *FEATURE_KEY, error.alias("error"), "exact_age"
    )


def expand_forms_by_class(passengers: DataFrame) -> DataFrame:
    """Explode each passenger into one row per ``class_name``."""
    return passengers.drop("pclass", LABEL).withColumn(
        "class_name", F.explode(F.lit(list(CLASS_CODES)))
    )


def encode_forms(forms: DataFrame) -> DataFrame:
    """Encode each form's ``INPUTS`` without rounding the age, and name the first invalid input in ``error``."""
    encoded = forms.withColumns(
        {
            "pclass": recode(F.col("class_name"), CLASS_CODES),
            "sex": recode(F.col("sex"), SEX_CODES),
            "age": nullify_non_finite(F.col("age")),
            "fare": nullify_non_finite(F.col("fare")),
            "embarked": recode(F.col("embarked"), PORT_CODES),
        }
    )
    required_columns = ("embarked", "sex", "age", "sibsp", "parch", "fare", "pclass")
    error = first_matching_label(
        {name: F.col(name).isNull() for name in required_columns}
    )
    return encoded.select("passenger_id", "class_name", *INPUTS, error.alias("error"))


def has_all_inputs() -> Column:
    return F.col("error").isNull() & F.col("age").isNotNull()


def rejection_reason(*required_columns: str) -> Column:
    """Return an encoded passenger's ``error``, falling back to the name of the first null required column."""
    return F.coalesce(
        "error",
        first_matching_label({name: F.col(name).isNull() for name in required_columns}),
    )


def deduplicate_complete_passengers(encoded: DataFrame) -> DataFrame:
    """Deduplicate complete records by ``FEATURE_KEY``, keeping the lowest id and the row count as ``merged``."""
    complete = encoded.filter(has_all_inputs() & F.col(LABEL).isNotNull())
    deduplicated = complete.groupBy(*FEATURE_KEY).agg(
        F.min("passenger_id").alias("passenger_id"), F.count("*").alias("merged")
    )
    return deduplicated.select("passenger_id", *FEATURE_KEY, "merged")


def with_age_split(encoded: DataFrame, seed: int) -> DataFrame:
    """Return valid passengers with a ``split_name``: 'train' or 'test' if the age is known, otherwise 'missing'."""
    split_name = F.when(F.col("age").isNull(), "missing").otherwise(
        random_split(["passenger_id"], TEST_FRACTION, seed)
    )
    return encoded.filter(F.col("error").isNull()).withColumn("split_name", split_name)


def fit_age_model(passengers: DataFrame, params: ForestParams) -> ForestRegressor:
    """Fit a forest to predict unrounded age from the train rows of ``with_age_split``. ``LABEL`` is not a feature."""
    return params.fit_regressor(
        passengers.filter(F.col("split_name") == "train"),
        "passenger_id",
        AGE_INPUTS,
        "exact_age",
    )


def impute_ages(encoded: DataFrame, model: ForestRegressor) -> DataFrame:
    """Return valid passengers with missing ages filled from the model's ``estimate`` and flagged as ``imputed``."""
    estimated = model.transform(encoded.filter(F.col("error").isNull())).withColumn(
        "imputed", F.col("age").isNull()
    )
    return estimated.withColumn(
        "age", F.coalesce("age", F.bround("estimate").try_cast("int"))
    )


def feature_rows(imputed: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Aggregate labelled passengers by ``FEATURE_KEY`` into weighted ``AGE_COUNTS`` of known and imputed ages."""
    conditions = ~F.col("imputed"), F.col("imputed")
    aggregations = [
        F.sum(F.when(condition, weight).otherwise(0)).alias(name)
        for name, condition in zip(AGE_COUNTS, conditions)
    ]
    return (
        imputed.dropna(subset=list(FEATURE_KEY))
        .groupBy(*FEATURE_KEY)
        .agg(*aggregations)
    )


def with_key_changes(imputed: DataFrame, feature_table: DataFrame) -> DataFrame:
    """Return each labelled passenger's feature key, its passenger count (``merged``) and its ``key_change``.

    ``key_change`` indicates whether the 'daily' load inserted the key, updated it or left it unchanged.
    """
    labelled = imputed.dropna(subset=list(FEATURE_KEY))
    daily_counts = (
        labelled.filter(F.col("load_name") == "daily")
        .groupBy(*FEATURE_KEY)
        .agg(F.count("*").alias("daily"))
    )
    total_count = sum(map(F.col, AGE_COUNTS)).alias("merged")
    change_type = (
        F.when(F.col("daily") == total_count, "inserted")
        .when(F.col("daily") > 0, "updated")
        .otherwise("unchanged")
    )
    key_changes = lookup(
        with_match(feature_table, labelled, FEATURE_KEY), daily_counts, FEATURE_KEY
    ).select(*FEATURE_KEY, total_count, change_type.alias("key_change"))
    joined = lookup(labelled, key_changes, FEATURE_KEY, keys_like=labelled)
    return joined.select(
        "passenger_id", "load_name", *FEATURE_KEY, "imputed", "merged", "key_change"
    )
