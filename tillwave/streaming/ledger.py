"""Streams that count each record once, from a ledger of the offsets received.

Each micro-batch writes the ledger as it stands after it, under its own number,
and is compared with the ledger before it.  So a copy is known however late it
comes, a batch that is repeated after a stop finds what it found before, and
what is kept grows with the gaps between offsets, not with the records.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.operators.offsets import merged_runs, not_in_runs, offset_runs
from tillwave.plans.records import TOPIC_TABLES, topic_sql
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records, record_identity
from tillwave.streaming.runner import run_to_end
from tillwave.streaming.sources import stream_table

SOURCE_KEYS = ["source", "msg_topic", "msg_partition"]


def _take_up(out: Outputs, batch: DataFrame, number: int, keys: list[str]) -> DataFrame:
    """Adds a batch to the ledger; returns the ledger before it."""
    runs = offset_runs(batch, keys)
    before = out.spark.read.schema(runs.schema).parquet(out.path(f"ledger/batch_id={number - 1}")) if number else runs.limit(0)
    merged_runs(before.unionByName(runs), keys).coalesce(1).write.mode("overwrite").parquet(out.path(f"ledger/batch_id={number}"))
    return before


def each_record_once(out: Outputs, records: DataFrame, write: Callable[[DataFrame, int], None]) -> None:
    """Hands the records of each micro-batch that were not received before to ``write``, with the number of the batch.

    ``write`` must replace what it wrote for the same number.
    """
    keys = record_identity(records)[:-1]

    def take(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        before = _take_up(out, batch, number, keys)
        write(not_in_runs(distinct_records(batch), before, keys), number)
        batch.unpersist()

    run_to_end(records, out.path("_checkpoint"), foreach_batch=take)


def delivery_ledger_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The runs of offsets received of every topic partition, with the number of deliveries.

    More than one run shows lost or late records; more deliveries than offsets show copies.
    """
    use_utc(spark)
    out = Outputs(spark, "delivery_ledger_stream", out_dir)
    streams = []
    for name in TOPIC_TABLES:
        records = stream_table(spark, tables_dir, name, max_files_per_trigger=max_files_per_trigger)
        topic = F.col("msg_topic") if "msg_topic" in records.columns else F.lit(None).cast("string").alias("msg_topic")
        streams.append(records.select(F.lit(name).alias("source"), topic, "msg_partition", "msg_offset"))
    run_to_end(functools.reduce(DataFrame.unionByName, streams), out.path("_checkpoint"),
               foreach_batch=lambda batch, number: _take_up(out, batch, number, SOURCE_KEYS) and None)
    ledgers = out.read("ledger")
    last = ledgers.agg(F.max("batch_id")).first()[0]
    return ledgers.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


_RECEIVED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, CAST({topic_sql(t)} AS VARCHAR) AS msg_topic, msg_partition, msg_offset FROM {t}" for t in TOPIC_TABLES)
DELIVERY_LEDGER_SQL = f"""
WITH received AS ({_RECEIVED_SQL}),
counted AS (SELECT source, msg_topic, msg_partition, msg_offset, count(*) AS n FROM received GROUP BY ALL),
placed AS (SELECT *, msg_offset - row_number() OVER (PARTITION BY source, msg_topic, msg_partition ORDER BY msg_offset) AS run FROM counted)
SELECT source, msg_topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, CAST(sum(n) AS BIGINT) AS deliveries
FROM placed GROUP BY source, msg_topic, msg_partition, run
"""
