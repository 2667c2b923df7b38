"""Model evaluation metrics computed as plain aggregates, over a whole table or grouped by the ``by`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def regression_metrics(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pairs``, ``zero_targets``, ``mae``, ``rmse``, ``mape`` and ``r2``.

    Rows with a null label or prediction are ignored. ``mape`` is a fraction and excludes zero labels.
    ``r2`` is null when all labels are equal.
    """
    target = F.col(label_col)
    error = F.col(prediction_col) - target
    mse = F.avg(error * error)
    return (
        df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(target == 0).alias("zero_targets"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(F.try_divide(error, target))).alias("mape"),
            F.when(
                F.min(target) < F.max(target), 1 - F.try_divide(mse, F.var_pop(target))
            ).alias("r2"),
        )
    )


def outcome_counts(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per observed (``actual``, ``predicted``) pair as ``entries``. Supports streaming DataFrames."""
    pairs = df.select(
        *by, F.col(label_col).alias("actual"), F.col(prediction_col).alias("predicted")
    )
    return (
        pairs.dropna(subset=["actual", "predicted"])
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("entries"))
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand ``outcome_counts`` into a square confusion matrix per group, filling missing cells with 0."""
    classes = counts.select(
        *by, F.explode(F.array("actual", "predicted")).alias("actual")
    ).distinct()
    cells = classes.join(classes.withColumnRenamed("actual", "predicted"), list(by))
    return cells.join(counts, [*by, "actual", "predicted"], "left").fillna(
        {"entries": 0}
    )


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, and per-group accuracy, from ``outcome_counts``.

    Two extra rows per group, 'macro' and 'weighted', hold the unweighted and support-weighted averages.
    Division by zero yields 0.
    """
    entries = F.col("entries")
    support = F.col("support")
    correct = F.col("correct")
    is_actual = F.col("actual") == F.col("class")
    is_predicted = F.col("predicted") == F.col("class")
    exploded = counts.withColumn(
        "class", F.explode(F.array_distinct(F.array("actual", "predicted")))
    )
    class_counts = exploded.groupBy(
        *by, F.col("class").cast("string").alias("class_name")
    ).agg(
        F.sum(F.when(is_actual, entries).otherwise(0)).alias("support"),
        F.sum(F.when(is_predicted, entries).otherwise(0)).alias("chosen"),
        F.sum(F.when(is_actual & is_predicted, entries).otherwise(0)).alias("correct"),
    )
    window = Window.partitionBy(*by)
    class_metrics = class_counts.withColumns(
        {
            "precision_score": _safe_divide(correct, F.col("chosen")),
            "recall_score": _safe_divide(correct, support),
            "f1_score": _safe_divide(2 * correct, support + F.col("chosen")),
            "accuracy": _safe_divide(
                F.sum(correct).over(window), F.sum(support).over(window)
            ),
        }
    )

    # Each class contributes to its own report row and to both summary rows, with a separate weight for each.
    def make_row(name: Column, weight: Column) -> Column:
        return F.struct(name.alias("line"), weight.cast("double").alias("weight"))

    one, weight = F.lit(1), F.col("weight")
    rows = F.array(
        make_row(F.col("class_name"), one),
        make_row(F.lit("macro"), one),
        make_row(F.lit("weighted"), support),
    )
    return (
        class_metrics.select("*", F.inline(rows))
        .groupBy(*by, F.col("line").alias("class_name"))
        .agg(
            F.sum(support).alias("support"),
            *[
                _safe_divide(F.sum(weight * F.col(score)), F.sum(weight)).alias(score)
                for score in SCORE_COLUMNS
            ],
            F.max("accuracy").alias("accuracy"),
        )
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
