"""Publish classifier evaluation reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureyard.operators.metrics import (
    classification_report,
    confusion_matrix,
    outcome_counts,
)
from featureyard.session import checkpoint, run_concurrently
from featureyard.workspace import Workspace


def report_classifiers(
    workspace: Workspace,
    name: str,
    scored: DataFrame,
    label_col: str,
    prediction_cols: Mapping[str, str],
) -> dict[str, float]:
    """Publish ``<name>_confusion`` and ``<name>_report`` from the prediction columns, and return accuracy per model."""
    group_cols = ["model_name"]
    wide_df = scored.select(label_col, *prediction_cols.values()).toDF(
        label_col, *prediction_cols
    )
    long_df = wide_df.unpivot(
        label_col, list(prediction_cols), "model_name", "prediction"
    )
    counts = checkpoint(outcome_counts(long_df, label_col, "prediction", group_cols))
    report, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.table(f"{name}_report").publish(
                classification_report(counts, group_cols)
            ),
            lambda: workspace.table(f"{name}_confusion").publish(
                confusion_matrix(counts, group_cols)
            ),
        ],
    )
    accuracy_by_model = dict(
        report.filter(F.col("class_name") == "macro")
        .select(*group_cols, "accuracy")
        .collect()
    )
    workspace.report(name, accuracy=accuracy_by_model)
    return accuracy_by_model
