"""Streaming job that processes incoming valuation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureyard.jobs.housing import read_macro_indicators, read_gazetteer_points
from featureyard.jobs.valuation import BASELINE_RULE
from featureyard.plans import valuation
from featureyard.session import checkpoint, run_concurrently
from featureyard.sources.tables import stream_table
from featureyard.streaming.runner import MAX_FILES_PER_BATCH, process_available_batches
from featureyard.workspace import Workspace


def stream_valuations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model: valuation.PriceModel = BASELINE_RULE,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Process each incoming request exactly once, writing either prices for five dates or a rejection reason."""
    workspace = Workspace(spark, work_dir)
    responses_table = workspace.table("valuation_answers")
    macro_df, points_df = run_concurrently(
        spark,
        [
            lambda: checkpoint(read_macro_indicators(spark, data_dir)),
            lambda: checkpoint(read_gazetteer_points(spark, data_dir)),
        ],
    )

    def process_batch(requests_df: DataFrame, batch_label: str) -> None:
        validated_df = checkpoint(valuation.validate(requests_df, points_df))
        priced_df = valuation.compute_price_changes(validated_df, macro_df, model)
        responses_table.add(
            priced_df.unionByName(
                valuation.get_rejected_requests(validated_df), allowMissingColumns=True
            ),
            batch_label,
        )

    stream_df = stream_table(spark, data_dir, "valuation_requests", files_per_batch)
    return process_available_batches(
        stream_df,
        workspace.stream_checkpoint("valuations"),
        process_batch,
        responses_table,
    )


JOBS = (stream_valuations,)
