"""Micro-batch execution of streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from ``checkpoint``.

    Returns once all available data is processed, unless ``every`` sets a trigger interval such as '5 minutes'.
    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
