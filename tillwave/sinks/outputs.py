"""Output folders of a job run, and the writers that fill them.

A job writes its outputs below one folder: each routed output, the
quarantine of records it could not use, labelled audit tables, keyed topic
outputs and written tables.  Writes replace what an earlier run wrote or add
only what it lacks, so repeating a run (after a lost executor or a restart)
never duplicates.  The job then returns its primary output as read back from
storage, so what a consumer reads is what was checked.

A keyed topic output holds ``key string, value string`` rows: the value is
the JSON text of the payload with null fields kept, the shape a topic
consumer receives.  The same rows can go to Kafka with ``format("kafka")``
when the connector is installed; here they are written as Parquet.

Quarantine writes filter the same input again; their filters (``IsNull``
and the like) are pushed to the Parquet scan, whose row-group statistics
skip the groups with nothing to set aside.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.session import scratch_path
from tillwave.sources.topics import distinct_records, record_identity

FILES_PER_FOLDER = 8
JSON_OUT = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss"}


class Outputs:
    """The output folder of one job run.

    ``root`` is taken from the caller, or else made fresh below the
    session's checkpoint folder (``spark.checkpoint.dir``), so every run
    writes to a shared, durable place.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` (replacing it) and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def routes(self, routed: DataFrame, name: str = "routes", route: str = "route") -> DataFrame:
        """Each route to its own folder (``<name>/route=<r>``) in one pass; read back."""
        routed.write.mode("overwrite").partitionBy(route).parquet(self.path(name))
        # The schema is given, as a write without rows leaves no file to take it from.
        return self.spark.read.schema(routed.schema).parquet(self.path(name)).select(*routed.columns)

    def totals(self, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Write ``df`` as the table ``name`` and publish the rows that changed since the last run to ``<name>_updates``."""
        written = self.table(df, name)
        self.publish(written, f"{name}_updates", keys)
        return written

    def quarantine(self, rejected: DataFrame, name: str = "quarantine") -> None:
        """Records the job set aside, with their ``reasons``."""
        rejected.write.mode("overwrite").parquet(self.path(name))

    def audit(self, df: DataFrame, label: str) -> None:
        """Report rows to the labelled audit table, leaving the data unchanged."""
        df.select(F.lit(label).alias("audit_label"), "*").write.mode("overwrite").parquet(
            self.path(f"audit/label={label}"))

    def keyed(self, df: DataFrame, name: str, key: Column, fields: dict[str, Column],
              deleted: Column | None = None) -> DataFrame:
        """Publish ``df`` as a keyed JSON topic output ``name``; read it back.  ``deleted`` rows get a null value."""
        keyed_json(df, key, fields, deleted).write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def add(self, df: DataFrame, name: str, keys: list[str], parts: list[str]) -> DataFrame:
        """Append the rows whose ``keys`` the table ``name`` lacks, in folders by ``parts``; the whole table.

        Rows with the same ``keys`` must have the same ``parts``: only the folders
        that ``df`` has rows for, by the last of them, are compared.  With ``parts``,
        ``df`` holds topic records, and ``keys`` is their identity; copies are dropped.
        """
        # Without rows this only makes the folder, so that it can be read.
        df.limit(0).write.mode("append").partitionBy(*parts).parquet(self.path(name))
        known = self.spark.read.schema(df.schema).parquet(self.path(name))
        if parts:
            touched = [row[0] for row in df.select(parts[-1]).distinct().collect()]  # one row for each folder
            known = known.where(F.col(parts[-1]).isin([part for part in touched if part is not None])
                                | (F.col(parts[-1]).isNull() if None in touched else F.lit(False)))
        known = known.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        new = df.join(known, same, "left_anti")
        if parts:
            new = by_folder(new, parts)
        new.write.mode("append").partitionBy(*parts).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def upsert(self, rows: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Append the ``rows`` that have a later ``position`` than the table's row of their ``keys``.

        Returns the table: the latest row of each key.  Repeating a run adds
        nothing, and an older input never replaces what a newer one wrote.
        """
        rows.limit(0).write.mode("append").parquet(self.path(name))
        values = [c for c in rows.columns if c not in keys]

        def latest() -> DataFrame:
            written = self.spark.read.schema(rows.schema).parquet(self.path(name))
            return written.groupBy(*keys).agg(F.max_by(F.struct(*values), "position").alias("_last")).select(*keys, "_last.*")

        known = latest().select(*keys, F.col("position").alias("_known"))
        later = rows.join(known, keys, "left").where(F.col("_known").isNull() | (F.col("position") > F.col("_known")))
        later.select(*rows.columns).write.mode("append").parquet(self.path(name))
        return latest()

    def publish(self, state: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Append the rows of ``state`` that differ from the last ones published for their ``keys``.

        A run that stopped half-way is made good by the next, which publishes
        what is still missing.  Returns the last row published for each key.
        """
        numbered = state.withColumn("run", F.lit(0).cast("long"))
        values = [c for c in state.columns if c not in keys]
        numbered.limit(0).write.mode("append").parquet(self.path(name))

        def latest() -> DataFrame:
            rows = self.spark.read.schema(numbered.schema).parquet(self.path(name))
            last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "run").alias("_last"), F.max("run").alias("_run"))
            return last

        run = (latest().agg(F.max("_run")).first()[0] or 0) + 1
        changed = (state.join(latest(), keys, "left")
                   .where(F.col("_last").isNull() | ~F.struct(*values).eqNullSafe(F.col("_last"))))
        changed.select(*state.columns, F.lit(run).cast("long").alias("run")).write.mode("append").parquet(self.path(name))
        return latest().select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in state.columns])

    def through(self, df: DataFrame, name: str, *keys: str) -> DataFrame:
        """Persist ``df`` keyed by ``keys`` and continue from what was written.

        Rows are sorted by the key within each task's files (so a reader of
        one key skips most row groups) but not hash-partitioned on it: a hot
        key holding a large share of the rows would otherwise make one task
        write all of them.  The lineage is cut: later stages restart from the
        written rows, which survive the loss of any executor.
        """
        df.sortWithinPartitions(*keys).write.mode("overwrite").parquet(self.path(name))
        return self.read(name)


def by_folder(records: DataFrame, parts: list[str]) -> DataFrame:
    """Each record once, gathered by its folder, so that not every task writes a file to each; a large folder gets a few.

    Copies of a record share its folder and file, so they meet in the one shuffle that gathers these.
    """
    file = F.pmod(F.xxhash64(*record_identity(records)), F.lit(FILES_PER_FOLDER))
    gathered = records.withColumn("_file", file).repartition(*parts, "_file")
    return distinct_records(gathered, *parts, "_file").drop("_file")


def keyed_json(df: DataFrame, key: Column, fields: dict[str, Column], deleted: Column | None = None) -> DataFrame:
    """``key``, and ``value`` = JSON object of ``fields`` with nulls kept, or null for a ``deleted`` key."""
    value = F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), JSON_OUT)
    if deleted is not None:
        value = F.when(~deleted, value)
    return df.select(*[c for c in ("msg_partition", "msg_offset") if c in df.columns],
                     key.cast("string").alias("key"), value.alias("value"))
