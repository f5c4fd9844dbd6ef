"""Starting a streaming query from its checkpoint and running it to the end of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_to_end(df: DataFrame, checkpoint: str, *, path: str | None = None, output_mode: str = "append",
               foreach_batch: Callable[[DataFrame, int], None] | None = None, name: str | None = None,
               timeout_seconds: float | None = None, partition_by: str | None = None) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``.

    Either ``path`` (a Parquet file sink, exactly once through its commit log)
    or ``foreach_batch`` (which must be idempotent per batch id) receives the
    output.  In production the same query runs with a processing-time
    trigger instead of ``availableNow``.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(partition_by)
    query = writer.trigger(availableNow=True).start()
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
