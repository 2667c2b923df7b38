"""Streaming jobs that score incoming passengers and monitor the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureyard.jobs.survival import load_survival_model, build_log_entries
from featureyard.plans import monitoring, passengers
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.files import Folder
from featureyard.sources.tables import stream_table
from featureyard.streaming.runner import MAX_FILES_PER_BATCH, process_available_batches
from featureyard.workspace import Workspace

_PINNED_VERSION_FILE = "model_version.json"


def stream_survival_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model_version: int | None = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Log each incoming passenger's prediction, label and timestamp once, and quarantine rows with missing features.

    The stream is pinned to the model version of its first run unless ``model_version`` overrides it.
    """
    workspace = Workspace(spark, work_dir)
    checkpoint_dir = Folder(spark, workspace.stream_checkpoint("survival"))
    pinned_version = (
        checkpoint_dir.read_json(_PINNED_VERSION_FILE)
        if checkpoint_dir.has(_PINNED_VERSION_FILE)
        else None
    )
    model, version = load_survival_model(
        workspace, data_dir, model_version or pinned_version
    )
    if pinned_version is None:
        checkpoint_dir.write_json(_PINNED_VERSION_FILE, version)
    log_table = workspace.table("survival_log")
    unscored_table = workspace.table("unscored_passengers")

    def score_batch(batch_df: DataFrame, batch_label: str) -> None:
        encoded_df = passengers.encode(batch_df)
        rejected_df = encoded_df.select(
            "passenger_id", passengers.rejection_reason("age").alias("reason")
        ).dropna()
        run_concurrently(
            spark,
            [
                lambda: log_table.add(
                    build_log_entries(model.transform(encoded_df), version), batch_label
                ),
                lambda: unscored_table.add(rejected_df, batch_label),
            ],
        )

    stream_df = stream_table(spark, data_dir, "passengers", files_per_batch)
    log_df = process_available_batches(
        stream_df, checkpoint_dir.path, score_batch, log_table
    )
    return log_df.select("passenger_id", "prediction", passengers.LABEL)


def stream_prediction_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Publish each model version's cumulative confusion matrix after every batch, once it has predicted two classes.

    Entries are deduplicated no matter how late they arrive, so there is no watermark. The streaming state holds one
    bit per entry, in bitmaps partitioned by matrix cell and ID range. Each batch loads only the bitmaps it updates
    and upserts their counts into a table that is aggregated to produce the matrices.
    """
    workspace = Workspace(spark, work_dir)
    matrices_table = workspace.table("monitor_matrices")
    unpublished_table = workspace.table("monitor_held_back")
    ranges_table = workspace.table("monitor_ranges", key=monitoring.CELL_RANGE_KEY)

    def publish_matrices(updated_ranges_df: DataFrame, _: str) -> None:
        # Spark commits state only once a batch is consumed, so a replayed batch is rewritten with the same counts.
        ranges_table.add(updated_ranges_df)
        counts_df = checkpoint(monitoring.sum_range_outcomes(ranges_table.read()))
        unpublished_df = (
            monitoring.publication_status(counts_df)
            .filter(~F.col("published"))
            .select(*monitoring.VERSION_KEY)
        )
        run_concurrently(
            spark,
            [
                lambda: matrices_table.publish(
                    monitoring.published_matrices(counts_df)
                ),
                lambda: unpublished_table.publish(unpublished_df),
            ],
        )

    outcomes_df = monitoring.outcomes_by_id_range(
        stream_table(spark, data_dir, "prediction_log", files_per_batch)
    )
    return process_available_batches(
        outcomes_df,
        workspace.stream_checkpoint("monitor_ranges"),
        publish_matrices,
        matrices_table,
        mode="update",
    )


JOBS = (stream_survival_predictions, stream_prediction_monitor)
