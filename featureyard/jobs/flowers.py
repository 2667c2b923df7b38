"""Feature loading, training and scoring jobs for the iris readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.jobs.exchange import read_source_files
from featureyard.jobs.reports import report_classifiers
from featureyard.models.forests import ForestParams, ForestClassifier
from featureyard.models.knn import KnnClassifier
from featureyard.operators.keyed import latest_per_key
from featureyard.plans.flowers import (
    FLOWER_FIELDS,
    MEASUREMENT_COLUMNS,
    READING_ORDER,
    complete_readings,
    incomplete_readings,
)
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.feature_store import FeatureGroup
from featureyard.sources.layouts import COMMA_DELIMITED
from featureyard.sources.tables import read_table
from featureyard.workspace import Workspace

LOAD_MODES = ("backfill", "daily", "both")
FOREST_MODEL = "flower_forest"
# With only four features, the error plateaus well before the full 1,000 trees.
QUICK_FOREST = ForestParams(trees=50)


def get_flower_feature_group(workspace: Workspace, version: int = 1) -> FeatureGroup:
    """Return the feature group that stores the latest reading for each distinct set of measurements."""
    return workspace.features.group(
        "flowers", version, MEASUREMENT_COLUMNS, READING_ORDER
    )


def upsert_readings(
    workspace: Workspace, group: FeatureGroup, readings: DataFrame
) -> None:
    """Upsert readings with all four measurements and quarantine the rest, recording the first missing measurement."""
    run_concurrently(
        workspace.spark,
        [
            lambda: group.upsert(complete_readings(readings)),
            lambda: workspace.table("incomplete_readings", key=["reading_id"]).add(
                incomplete_readings(readings)
            ),
        ],
    )


def load_flower_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    mode: str = "both",
    backfill_csv: str | None = None,
    version: int = 1,
) -> DataFrame:
    """Load the iris feature table from the CSV backfill, the daily feed, or both in that order."""
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
    workspace = Workspace(spark, work_dir)
    group = get_flower_feature_group(workspace, version)
    is_backfill = F.col("feed") == "backfill"
    if mode != "daily":
        backfill = read_source_files(
            workspace,
            data_dir,
            "flowers",
            COMMA_DELIMITED,
            backfill_csv,
            where=is_backfill,
        )
        upsert_readings(workspace, group, backfill)
    if mode != "backfill":
        upsert_readings(
            workspace,
            group,
            read_table(spark, data_dir, "flowers").filter(~is_backfill),
        )
    return group.read().select(*FLOWER_FIELDS)


def classify_flowers(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Predict the variety of each flower whose latest reading is unlabelled, using k-nearest neighbours."""
    flowers = checkpoint(
        latest_per_key(
            complete_readings(read_table(spark, data_dir, "flowers")),
            MEASUREMENT_COLUMNS,
            READING_ORDER,
        )
    )
    is_labelled = F.col("variety").isNotNull()
    model = KnnClassifier.fit(
        flowers.filter(is_labelled),
        MEASUREMENT_COLUMNS,
        "variety",
        F.col("reading_id"),
        k,
    )
    return model.transform(flowers.filter(~is_labelled)).select(
        "reading_id", "prediction", "votes"
    )


def train_flower_forest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    backfill_csv: str | None = None,
    forest: ForestParams = QUICK_FOREST,
) -> DataFrame:
    """Train and register a random forest classifier on all varieties in the backfill, without normalizing labels.

    Trains on each flower's latest reading, if it is labelled. Returns the predictions on the training set,
    which help identify mislabelled readings.
    """
    workspace = Workspace(spark, work_dir)
    backfill = read_source_files(
        workspace,
        data_dir,
        "flowers",
        COMMA_DELIMITED,
        backfill_csv,
        where=F.col("feed") == "backfill",
    )
    train = checkpoint(
        latest_per_key(
            complete_readings(backfill), MEASUREMENT_COLUMNS, READING_ORDER
        ).dropna(subset="variety")
    )
    model = forest.fit_classifier(train, "reading_id", MEASUREMENT_COLUMNS, "variety")
    params = {**forest._asdict(), "classes": model.classes}
    workspace.models.register(
        FOREST_MODEL, model, {"train_rows": train.count()}, params
    )
    return _score_readings(model, train)


def score_flower_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_version: int | None = None,
) -> DataFrame:
    """Score all non-backfill readings with a registered random forest and report its accuracy.

    ``model_version`` defaults to the latest; ``train_flower_forest`` runs first only if none is given or registered.
    Readings with a missing measurement get no prediction. The confusion matrix and the classification report are
    published as ``flower_feed_confusion`` and ``flower_feed_report``.
    """
    workspace = Workspace(spark, work_dir)
    if model_version is None and not workspace.models.versions(FOREST_MODEL):
        train_flower_forest(spark, data_dir, workspace.root)
    version = workspace.models.card(FOREST_MODEL, model_version)["version"]
    feed = read_table(spark, data_dir, "flowers").filter(F.col("feed") != "backfill")
    readings = feed.select("reading_id", "variety", *MEASUREMENT_COLUMNS).distinct()
    model = workspace.models.load(ForestClassifier, FOREST_MODEL, version)
    scored = workspace.table("scored_flowers").publish(_score_readings(model, readings))
    report_classifiers(
        workspace,
        "flower_feed",
        scored,
        "variety",
        {f"{FOREST_MODEL}_v{version}": "prediction"},
    )
    return scored


def _score_readings(model: ForestClassifier, readings: DataFrame) -> DataFrame:
    is_correct = (F.col("prediction") == F.col("variety")).alias("correct")
    return model.transform(readings).select(
        "reading_id", "variety", "prediction", "probability", is_correct
    )


JOBS = (load_flower_features, classify_flowers, train_flower_forest, score_flower_feed)
