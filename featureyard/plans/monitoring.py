"""Prediction logs and performance metrics for the survival models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureyard.functions.parsing import to_count, to_month_first_time
from featureyard.operators.joins import lookup
from featureyard.operators.metrics import confusion_matrix, outcome_counts
from featureyard.operators.ordering import top_per_group

VERSION_KEY = ["model_version"]
CELL_RANGE_KEY = [*VERSION_KEY, "actual", "predicted", "id_range"]
# A Spark bitmap holds 2 ** 15 bit positions.
_BITMAP_BITS = 15


def deduplicate_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct rows of ``log_id``, ``model_version`` and ``columns``. Rows sharing an id are duplicates."""
    return log.select("log_id", *VERSION_KEY, *columns).distinct()


def with_current_labels(log: DataFrame, passengers: DataFrame) -> DataFrame:
    """Join each log entry to its passenger's current label and flag mismatches with the logged label."""
    entries = deduplicate_entries(
        log,
        "passenger_id",
        "prediction",
        to_count(F.col("label_text")).alias("logged_label"),
    )
    survived = F.col("survived")
    return lookup(
        entries,
        passengers.select("passenger_id", survived),
        ["passenger_id"],
        keys_like=log,
    ).select(
        "log_id",
        "passenger_id",
        *VERSION_KEY,
        "prediction",
        survived,
        (F.col("prediction") == survived).alias("correct"),
        "logged_label",
        (F.col("logged_label") != survived).alias("label_differs"),
    )


def logged_outcomes(log: DataFrame) -> DataFrame:
    """Compute ``outcome_counts`` per model version for entries with a prediction and a parseable label."""
    entries = deduplicate_entries(
        log, "prediction", to_count(F.col("label_text")).alias("label")
    )
    return outcome_counts(entries, "label", "prediction", VERSION_KEY)


def outcomes_by_id_range(log: DataFrame) -> DataFrame:
    """Count valid ``entries`` per model version, confusion matrix cell and range of 32,768 ids. Supports streaming.

    Each count is backed by a bitmap of ids. A duplicate sets the same bit, so an entry is counted once no matter how
    late its duplicates arrive. Sequential ids need about one bit each per populated cell; ids spread across the full
    64-bit range would need one bitmap each.
    """
    valid_entries = log.select(
        "log_id",
        *VERSION_KEY,
        to_count(F.col("label_text")).alias("actual"),
        "prediction",
    ).dropna()
    id_range = F.shiftright("log_id", _BITMAP_BITS).alias("id_range")
    id_bitmap = F.bitmap_construct_agg(F.pmod("log_id", F.lit(2**_BITMAP_BITS)))
    grouped = valid_entries.groupBy(
        *VERSION_KEY, "actual", F.col("prediction").alias("predicted"), id_range
    )
    return grouped.agg(F.bitmap_count(id_bitmap).alias("entries"))


def sum_range_outcomes(range_counts: DataFrame) -> DataFrame:
    """Roll up the output of ``outcomes_by_id_range`` into the same totals as ``logged_outcomes``."""
    return range_counts.groupBy(*VERSION_KEY, "actual", "predicted").agg(
        F.sum("entries").alias("entries")
    )


def publication_status(counts: DataFrame) -> DataFrame:
    """Flag each model version as ``published`` if it has exactly two distinct predicted classes."""
    return counts.groupBy(*VERSION_KEY).agg(
        (F.count_distinct("predicted") == 2).alias("published")
    )


def published_matrices(counts: DataFrame) -> DataFrame:
    """Return the confusion matrices of the published model versions."""
    return confusion_matrix(
        counts.join(
            publication_status(counts).filter("published"), VERSION_KEY, "left_semi"
        ),
        VERSION_KEY,
    )


def latest_entries(log: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` entries per model version, excluding entries without a parseable timestamp."""
    entries = deduplicate_entries(
        log,
        to_month_first_time(F.col("logged_text")).alias("logged_at"),
        "prediction",
        "label_text",
    )
    latest = top_per_group(
        entries.dropna(subset="logged_at"),
        VERSION_KEY,
        [F.desc("logged_at"), F.desc("log_id")],
        n,
    )
    return latest.select(
        *VERSION_KEY, "place", "log_id", "logged_at", "prediction", "label_text"
    )


def daily_history(log: DataFrame) -> DataFrame:
    """Compute cumulative confusion counts and accuracy per model version as of the end of each day.

    Entries are pre-aggregated by day, so the running totals only process one row per version and day.
    """
    binary_entries = log.filter(
        F.col("prediction").isin(0, 1) & F.col("label_text").isin("0", "1")
    )
    log_date = to_month_first_time(F.col("logged_text")).cast("date").alias("log_date")
    dated_entries = deduplicate_entries(
        binary_entries, log_date, "label_text", "prediction"
    ).dropna(subset="log_date")

    matrix_cells = {
        "true_neg": ("0", 0),
        "false_pos": ("0", 1),
        "false_neg": ("1", 0),
        "true_pos": ("1", 1),
    }
    daily_counts = dated_entries.groupBy(*VERSION_KEY, "log_date").agg(
        F.count("*").alias("entries"),
        *[
            F.count_if(
                (F.col("label_text") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in matrix_cells.items()
        ],
    )
    cumulative_window = Window.partitionBy(*VERSION_KEY).orderBy("log_date")
    true_neg, false_pos, false_neg, true_pos = map(F.col, matrix_cells)
    return daily_counts.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in matrix_cells}
    ).withColumns(
        {
            "accuracy": (true_neg + true_pos)
            / (true_neg + false_pos + false_neg + true_pos),
            "published": (true_neg + false_neg > 0) & (true_pos + false_pos > 0),
        }
    )
