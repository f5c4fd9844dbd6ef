"""Received records as runs of consecutive offsets.

A topic partition numbers its records, so what has been received of it is a few
runs ``first_offset`` to ``last_offset``: their number grows with the gaps, not
with the records.  Runs are found within small ranges of offsets first, so a
partition with most of the records is spread over many tasks.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1 << 14
RUN_COLUMNS = ["first_offset", "last_offset", "deliveries"]


def offset_runs(records: DataFrame, keys: list[str]) -> DataFrame:
    """The runs of ``msg_offset`` for each value of ``keys``; ``deliveries`` counts the rows in a run, copies included."""
    counted = records.groupBy(*keys, "msg_offset").agg(F.count("*").alias("n")).withColumn("_range", F.expr(f"msg_offset div {RANGE}"))
    place = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy("msg_offset"))
    runs = counted.withColumn("_run", F.col("msg_offset") - place).groupBy(*keys, "_range", "_run").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.sum("n").alias("deliveries"))
    return merged_runs(runs, keys)


def merged_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs that overlap or touch made one."""
    ordered = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("first_offset") > reached + 1)).cast("int")
    return (runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                                        F.sum("deliveries").alias("deliveries")).select(*keys, *RUN_COLUMNS))


def not_in_runs(records: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """The records whose offset lies in none of ``runs``."""
    known = runs.select(*[F.col(key).alias(f"_{key}") for key in keys], "first_offset", "last_offset",
                        F.explode(F.expr(f"sequence(first_offset div {RANGE}, last_offset div {RANGE})")).alias("_range"))
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    inside = [F.expr(f"msg_offset div {RANGE}") == F.col("_range"), F.col("msg_offset").between(F.col("first_offset"), F.col("last_offset"))]
    return records.join(known, functools.reduce(Column.__and__, [*same, *inside]), "left_anti")
