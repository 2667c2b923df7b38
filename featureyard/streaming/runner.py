"""Run a streaming query over all currently available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from featureyard.session import create_local_df
from featureyard.sources.stored import StoredTable

MAX_FILES_PER_BATCH = 1000


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    output_table: StoredTable,
    mode: str = "append",
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch since the checkpoint, then stop and return the output table.

    After a failure, Spark replays the last batch with the same label, so ``process_batch`` must either
    write under that label or make only idempotent changes.
    """
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        process_batch(
            create_local_df(stream_df.sparkSession, [], stream_df.schema.toDDL()),
            "nothing-arrived",
        )
    return output_table.read()
