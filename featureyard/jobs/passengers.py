"""Jobs that prepare passenger data for the survival models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.jobs.exchange import read_source_files
from featureyard.jobs.passenger_table import PassengerTable, impute_and_report
from featureyard.models.forests import ForestParams
from featureyard.operators.encoding import ordinal_encode
from featureyard.operators.keyed import latest_per_key, union_tables
from featureyard.operators.ordering import number_rows
from featureyard.operators.profiles import profile_table
from featureyard.operators.splits import SEED, random_split
from featureyard.plans import passengers
from featureyard.plans.passengers import FEATURE_KEY, LABEL
from featureyard.session import checkpoint
from featureyard.sources.feature_store import FeatureView
from featureyard.sources.layouts import COMMA_DELIMITED
from featureyard.sources.tables import read_table
from featureyard.workspace import Workspace

# With so few features, the error plateaus well before the full 1,000 trees.
QUICK_FOREST = ForestParams(trees=50)


def read_encoded_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers.encode(read_table(spark, data_dir, "passengers"))


def load_complete_passengers(
    workspace: Workspace, data_dir: str, version: int = 1
) -> FeatureView:
    """Upsert passengers with no missing values into their feature group, and return its feature view."""
    group = workspace.features.group("known_passengers", version, FEATURE_KEY)
    group.upsert(
        passengers.deduplicate_complete_passengers(
            read_encoded_passengers(workspace.spark, data_dir)
        )
    )
    return workspace.features.view(group.name, version, group, [LABEL])


def profile_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw passenger table to find missing values before encoding and imputation."""
    return profile_table(read_table(spark, data_dir, "passengers").drop("passenger_id"))


def encode_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sex and port with fixed codes, convert ages to integers, and flag each passenger's first invalid input."""
    return read_encoded_passengers(spark, data_dir).drop("exact_age")


def ordinal_encode_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each raw input of the age model as its rank among the column's distinct values."""
    output_columns = {name: f"{name}_code" for name in passengers.AGE_INPUTS}
    passengers_df = read_table(spark, data_dir, "passengers").select(
        "passenger_id", *output_columns
    )
    return ordinal_encode(passengers_df, output_columns).select(
        "passenger_id", *output_columns.values()
    )


def random_split_passengers(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign passengers to train and test sets using a reproducible random split."""
    split = random_split(["passenger_id"], test_share, seed)
    return read_table(spark, data_dir, "passengers").select(
        "passenger_id", LABEL, split.alias("split_name")
    )


def impute_passenger_ages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    forest: ForestParams = QUICK_FOREST,
) -> DataFrame:
    """Impute missing ages with a random forest trained on the known ages."""
    _, imputed = impute_and_report(
        Workspace(spark, work_dir), read_encoded_passengers(spark, data_dir), forest
    )
    return imputed.select("passenger_id", "imputed", "split_name", "estimate", "age")


def passenger_feature_view(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, version: int = 1
) -> DataFrame:
    """Store complete passenger records in a keyed feature table, and return labelled training data from its view."""
    return load_complete_passengers(
        Workspace(spark, work_dir), data_dir, version
    ).training_data()


def load_passenger_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    passengers_csv: str | None = None,
    version: int = 1,
    forest: ForestParams = QUICK_FOREST,
) -> DataFrame:
    """Read passengers from CSV files, impute missing ages, and upsert them into their feature table.

    Passengers with an invalid input or a missing label are quarantined. Each passenger is counted once across
    loads, so loading is idempotent. This full load fits and registers a new age model;
    ``daily_passenger_features`` updates the table incrementally without retraining.
    """
    workspace = Workspace(spark, work_dir)
    table = PassengerTable(workspace, version)
    table.rebuild(
        passengers.encode(
            read_source_files(
                workspace, data_dir, "passengers", COMMA_DELIMITED, passengers_csv
            )
        ),
        forest,
    )
    return table.group.read()


def daily_passenger_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    passengers_csv: str | None = None,
    version: int = 1,
    forest: ForestParams = QUICK_FOREST,
) -> DataFrame:
    """Load a daily batch of passengers into the feature table using its saved age model, writing only changed keys.

    If given, ``passengers_csv`` is the daily batch; no other source is read and no model is fitted. Otherwise, the
    10% of passengers with the highest IDs form the batch and the rest form the backfill, which is loaded first if
    the workspace has no table yet.

    Returns each valid passenger from these loads with the stored key and its passenger count. ``key_change`` is
    'inserted' if all of the key's passengers came from the daily batch, 'updated' if some did, and otherwise 'unchanged'.
    """
    workspace = Workspace(spark, work_dir)
    table = PassengerTable(workspace, version)

    def read_batch(path: str | None, condition: Column | str = "true") -> DataFrame:
        encoded = passengers.encode(
            read_source_files(
                workspace, data_dir, "passengers", COMMA_DELIMITED, path, condition
            )
        )
        return checkpoint(latest_per_key(encoded, ["passenger_id"], encoded.columns))

    if passengers_csv:
        batches = {"daily": read_batch(passengers_csv)}
    else:
        is_daily = _is_in_latest_decile(read_table(spark, data_dir, "passengers"))
        batches = {
            "backfill": read_batch(None, ~is_daily),
            "daily": read_batch(None, is_daily),
        }
        if table.age_model_version() is None:
            table.rebuild(batches["backfill"], forest)
    table.add(batches["daily"])
    workspace.report(
        "daily_passenger_features", age_model_version=table.age_model_version()
    )

    loaded = union_tables(
        [df.withColumn("load_name", F.lit(name)) for name, df in batches.items()]
    )
    return passengers.with_key_changes(
        checkpoint(passengers.impute_ages(loaded, table.age_model())),
        table.group.read(),
    )


def _is_in_latest_decile(passengers_df: DataFrame) -> Column:
    numbered = number_rows(
        passengers_df.select("passenger_id"), ["passenger_id"], "place"
    )
    row_count = numbered.count()
    latest_decile = numbered.filter(
        F.col("place") > row_count - math.ceil(row_count / 10)
    )
    return F.col("passenger_id") >= latest_decile.agg(F.min("passenger_id")).first()[0]


JOBS = (
    profile_passengers,
    encode_passengers,
    ordinal_encode_passengers,
    random_split_passengers,
    impute_passenger_ages,
    passenger_feature_view,
    load_passenger_features,
    daily_passenger_features,
)
