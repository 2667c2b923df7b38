"""Model monitoring reports built from the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureyard.operators.metrics import classification_report, confusion_matrix
from featureyard.plans import monitoring
from featureyard.session import checkpoint
from featureyard.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def attach_survival_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to the passenger's current label, and flag labels that have changed."""
    return monitoring.with_current_labels(
        _read_prediction_log(spark, data_dir), read_table(spark, data_dir, "passengers")
    )


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model version's confusion matrix, including zero-count cells."""
    return confusion_matrix(
        checkpoint(monitoring.logged_outcomes(_read_prediction_log(spark, data_dir))),
        monitoring.VERSION_KEY,
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1, their averages, and accuracy for each model version."""
    return classification_report(
        monitoring.logged_outcomes(_read_prediction_log(spark, data_dir)),
        monitoring.VERSION_KEY,
    )


def latest_predictions(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the most recent log entries for each model version."""
    return monitoring.latest_entries(_read_prediction_log(spark, data_dir), places)


def daily_monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily monitoring metrics for each model version as of each day."""
    return monitoring.daily_history(_read_prediction_log(spark, data_dir))


JOBS = (
    attach_survival_labels,
    prediction_confusion,
    prediction_report,
    latest_predictions,
    daily_monitor_history,
)
