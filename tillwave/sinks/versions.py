"""Keyed tables written as numbered changes, with a snapshot now and then.

Step ``n`` of a stream stores the rows that it changes in ``changes/batch_id=n``.
After every few steps the latest row of each key is stored as a snapshot, and a
reader takes the last snapshot and the few changes after it.  So reading costs
the same after many steps as after a few.

A step that stopped half-way runs again under its number and replaces all that
it wrote, its snapshot included, before a later step reads it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwave.sinks.outputs import Outputs

SNAPSHOT_EVERY = 16
#: Where a record stands in the order of arrival, as tables that keep the last record of a key store it.
POSITION = "position struct<msg_time: timestamp, msg_partition: int, msg_offset: long>"


class VersionedTable:
    """The table ``name`` of a job, with one row for each value of ``keys``, which are never null."""

    def __init__(self, out: Outputs, name: str, schema: str, keys: list[str], every: int = SNAPSHOT_EVERY):
        self.spark, self.keys, self.every = out.spark, keys, every
        self.changes, self.snapshots = out.path(f"{name}/changes"), out.path(f"{name}/snapshots")
        self.schema = self.spark.createDataFrame([], schema).schema
        self.values = [column for column in self.schema.names if column not in keys]

    def put(self, rows: DataFrame, number: int) -> DataFrame:
        """Stores the new rows of the keys that step ``number`` changes; returns them as written."""
        path = f"{self.changes}/batch_id={number}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        if (number + 1) % self.every == 0:
            self._latest(number + 1 - self.every, number).write.mode("overwrite").parquet(f"{self.snapshots}/batch_id={number}")
        return self.spark.read.schema(self.schema).parquet(path)

    def upsert(self, rows: DataFrame, number: int, replaced: dict[str, str] | None = None) -> DataFrame:
        """Stores the ``rows`` with a later ``position`` than the table's row of their keys; returns them.

        ``replaced`` maps a column to the one whose earlier value it takes.
        """
        known = self.as_of(number - 1, rows).select(*self.keys, F.struct(*self.values).alias("_known"))
        later = rows.join(known, self.keys, "left").where(
            F.col("_known").isNull() | (F.col("position") > F.col("_known.position")))
        return self.put(later.withColumns({new: F.col(f"_known.{old}") for new, old in (replaced or {}).items()}), number)

    def add(self, amounts: DataFrame, number: int) -> DataFrame:
        """Adds ``amounts``, one row for each key, to the table's values; stores and returns the rows that change."""
        known = self.as_of(number - 1, amounts).select(*self.keys, F.struct(*self.values).alias("_known"))
        sums = {value: F.coalesce(F.col(value), F.lit(0)) + F.coalesce(F.col(f"_known.{value}"), F.lit(0)) for value in self.values}
        summed = amounts.join(known, self.keys, "left").select(*self.keys, "_known", *[c.alias(v) for v, c in sums.items()])
        return self.put(summed.where(F.col("_known").isNull() | (F.struct(*self.values) != F.col("_known"))), number)

    def as_of(self, number: int, of: DataFrame | None = None) -> DataFrame:
        """The latest row of each key after step ``number``; with ``of``, only of the keys found there."""
        return self._latest((number + 1) // self.every * self.every, number, of)

    def current(self) -> DataFrame:
        """The latest row of each key."""
        files = self.spark.read.schema(self.schema).parquet(self.changes).inputFiles()
        return self.as_of(max((int(re.search(r"batch_id=(\d+)", file)[1]) for file in files), default=-1))

    def _latest(self, first: int, last: int, of: DataFrame | None = None) -> DataFrame:
        """The latest rows by the snapshot before step ``first`` and the changes from there to ``last``."""
        reader = self.spark.read.schema(self.schema)
        rows = self.spark.createDataFrame([], self.schema) if first == 0 else reader.parquet(f"{self.snapshots}/batch_id={first - 1}")
        rows = rows.withColumn("_step", F.lit(-1))
        for step in range(first, last + 1):
            rows = rows.unionByName(reader.parquet(f"{self.changes}/batch_id={step}").withColumn("_step", F.lit(step)))
        if of is not None:  # before the rows are gathered by key, so that only these are
            rows = rows.join(of.select(*self.keys), self.keys, "left_semi")
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), "_step").alias("_last"))
                .select(*[F.col(c) if c in self.keys else F.col(f"_last.{c}").alias(c) for c in self.schema.names]))
