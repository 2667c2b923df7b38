"""Streaming upserts of flower readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureyard.jobs.flowers import get_flower_feature_group, upsert_readings
from featureyard.plans.flowers import FLOWER_FIELDS
from featureyard.sources.tables import stream_table
from featureyard.streaming.runner import MAX_FILES_PER_BATCH, process_available_batches
from featureyard.workspace import Workspace


def stream_flower_upserts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    version: int = 1,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming readings into the iris feature table. Late or duplicate readings never overwrite newer ones."""
    workspace = Workspace(spark, work_dir)
    feature_group = get_flower_feature_group(workspace, version)
    return process_available_batches(
        stream_table(spark, data_dir, "flowers", files_per_batch),
        workspace.stream_checkpoint(f"flowers-v{version}"),
        lambda readings_df, _: upsert_readings(workspace, feature_group, readings_df),
        feature_group.table,
    ).select(*FLOWER_FIELDS)


JOBS = (stream_flower_upserts,)
