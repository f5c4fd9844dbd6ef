"""Changelog topics read as tables.

In a changelog topic each record is the new value for its key; the last
arrival wins and a record with a null value (a tombstone) deletes the key.
As a batch this is one aggregation per key, ``max_by`` over the arrival
order.  It is partially aggregated before the shuffle, so a hot key costs one
row per map task, and redelivered copies need no removal: an identical copy
cannot change which record is last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                  deleted: Column | None = None) -> DataFrame:
    """One row per key with the values of its last record in ``order``.

    ``deleted`` marks tombstones; keys whose last record is a tombstone are
    dropped.  Tombstones must stay in the input: dropping them first would
    resurrect the value they delete.
    """
    flag = F.coalesce(deleted, F.lit(False)) if deleted is not None else F.lit(False)
    latest = F.max_by(F.struct(flag.alias("_deleted"), *[F.col(v) for v in values]), F.struct(*order))
    table = df.groupBy(*keys).agg(latest.alias("_last"))
    return (table.where(~F.col("_last._deleted"))
            .select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values]))
