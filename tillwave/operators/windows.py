"""Event-time windows with zero-grace lateness, as a stream processor decides it.

A stream processor keeps, per input partition, the greatest event time seen
so far (its stream time).  With zero grace a window closes once the stream
time reaches its end, and a record arriving later for that window is left out
of it.  The batch form computes each record's stream time - the greatest
event time among the earlier records of its partition in offset order - with
a running maximum spread over offset ranges, then keeps each (record, window)
pair whose window had not closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwave.operators.prefix import Fold, offset_bucket, running_fold

OFFSET_BUCKET = 1 << 20


def with_stream_time(df: DataFrame, event_time: str, *, partition: str = "msg_partition",
                     offset: str = "msg_offset", bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Add ``stream_time``: the greatest ``event_time`` among the strictly
    earlier records of the same partition (null for the first)."""
    return running_fold(df, [partition], [F.col(offset)], offset_bucket(F.col(offset), bucket_size),
                        [Fold("stream_time", "max", F.col(event_time))], inclusive=False)


def time_windows(event_time: Column, size: str, slide: str | None = None) -> Column:
    """The epoch-aligned windows ``[start, start + size)`` containing the time."""
    return F.window(event_time, size, slide) if slide else F.window(event_time, size)


def open_window_rows(df: DataFrame, event_time: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per (record, window containing it) whose window was still open
    when the record arrived: ``window_end > stream_time`` (or no stream time).

    ``df`` must already carry ``stream_time``.
    """
    w = df.withColumn("_window", time_windows(F.col(event_time), size, slide))
    w = (w.withColumn("window_start", F.col("_window.start"))
         .withColumn("window_end", F.col("_window.end")).drop("_window"))
    open_ = F.col("stream_time").isNull() | (F.col("window_end") > F.col("stream_time"))
    return w.where(open_)
