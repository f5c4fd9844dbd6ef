"""Interval joins: equal keys and event times within a band of each other.

Joining on the key alone puts every row of a key in one task, so a key
holding a large share of the rows would be processed by one task.  The join
key here is the key plus a time bucket of the left side's time, with buckets
as wide as the band: a right row can only match left rows in its own bucket
or the ones next to it, so it is offered to those few buckets, and each
(left, right) pair still meets exactly once.  A hot key is then spread over
as many tasks as its time range has buckets.

Inner and left joins come straight from the bucketed join (the left side is
never copied).  The full join adds the right rows that matched nothing, found
with an anti join on the right rows' identity.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000))


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, *, before: dt.timedelta, after: dt.timedelta,
                  how: str = "inner") -> DataFrame:
    """Rows where keys are equal and ``right_time`` lies in
    ``[left_time - before, left_time + after]``, both ends included.

    ``how`` is ``inner``, ``left`` or ``full``; unmatched rows get nulls on
    the other side.  Column names of the two sides must not collide; rows
    with a null key or time never match.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError("how must be inner, left or full")
    width = max(1, math.ceil(max(before.total_seconds(), after.total_seconds())))
    lo = F.col(left_time) - F.make_dt_interval(secs=F.lit(before.total_seconds()))
    hi = F.col(left_time) + F.make_dt_interval(secs=F.lit(after.total_seconds()))

    lb = left.withColumn("_ij_bucket", _bucket(F.col(left_time), width))
    # The left times a right row can match lie within one band width of it.
    rb = (right.withColumn("_ij_hit", F.lit(True))
          .withColumn("_ij_bucket", F.explode(F.sequence(_bucket(F.col(right_time), width) - 1,
                                                          _bucket(F.col(right_time), width) + 1))))
    cond = ((lb[left_key] == rb[right_key]) & (lb["_ij_bucket"] == rb["_ij_bucket"])
            & (rb[right_time] >= lo) & (rb[right_time] <= hi))
    joined = lb.join(rb, cond, "inner" if how == "inner" else "left")
    out = joined.select(*[lb[c] for c in left.columns], *[rb[c] for c in right.columns], rb["_ij_hit"])
    if how != "full":
        return out.drop("_ij_hit")
    # Right rows that matched nothing.  Identical right rows always share
    # their match outcome, so matching on all right columns (nulls equal) is
    # exact and keeps the multiplicity of unmatched rows.
    matched = out.where(F.col("_ij_hit")).select(*right.columns).distinct()
    unmatched = right.join(matched, on=[right[c].eqNullSafe(matched[c]) for c in right.columns],
                           how="left_anti")
    lonely = unmatched.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns],
                              *[F.col(c) for c in right.columns])
    return out.drop("_ij_hit").unionByName(lonely)
