"""A replayable archive of all topics, split by topic and day."""

from __future__ import annotations

import datetime as dt
import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.operators.prefix import Fold, running_fold, time_bucket
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import arrival_order, read_table, record_identity

TOPIC_TABLES = ["order_events", "promo_records", "feedback_posts", "stock_moves", "web_orders", "web_payments",
                "member_log", "design_votes", "pref_events", "flash_votes", "app_purchases"]
TABLES_AT_ONCE = 4


def archived(out: Outputs, records: DataFrame, name: str) -> DataFrame:
    """Add the records that the archive of topic table ``name`` lacks, and return the whole archive."""
    dated = records.withColumn("archive_date", F.to_date("msg_time"))
    parts = ["msg_topic", "archive_date"] if "msg_topic" in records.columns else ["archive_date"]
    return out.add(dated, f"archive/{name}", record_identity(records), parts)


def day_report(records: DataFrame, name: str) -> DataFrame:
    """What each topic partition holds of each day."""
    topic = F.col("msg_topic") if "msg_topic" in records.columns else F.lit(None).cast("string")
    return (records.groupBy(F.lit(name).alias("source"), topic.alias("msg_topic"), "msg_partition", "archive_date")
            .agg(F.count(F.lit(1)).alias("records"), F.min("msg_offset").alias("first_offset"),
                 F.max("msg_offset").alias("last_offset"), F.min("msg_time").alias("first_time"),
                 F.max("msg_time").alias("last_time")))


def topic_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive every topic table; with the same ``out_dir``, a later run adds only what is new.

    A few tables are written at a time, so that a small one leaves no executor idle.
    """
    use_utc(spark)
    out = Outputs(spark, "topic_archive", out_dir)

    def report(name: str) -> DataFrame:
        return day_report(archived(out, read_table(spark, tables_dir, name), name), name)

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return functools.reduce(DataFrame.unionByName, pool.map(report, TOPIC_TABLES))


def replayed(archive: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The archived records of some days with ``replay_no``, their place in the order of arrival.

    Only the folders of these days are opened.  Places are counted within each
    minute first, so numbering is spread over as many tasks as there are minutes.
    """
    days = archive.where(F.col("archive_date").between(F.lit(first), F.lit(last)))
    topic = ["msg_topic"] if "msg_topic" in archive.columns else []
    return running_fold(days.withColumn("_all", F.lit(0)), ["_all"], arrival_order(*topic), time_bucket(F.col("msg_time"), 60),
                        [Fold("replay_no", "sum", F.lit(1).cast("long"))]).drop("_all")


def topic_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None, first: dt.date = dt.date(2025, 4, 14),
                 last: dt.date = dt.date(2025, 4, 16)) -> DataFrame:
    """Write the records of chosen days again, numbered, so that later jobs can repeat their work after a fault.

    They come from the archive below ``out_dir``, which first takes up what it lacks.
    """
    use_utc(spark)
    out = Outputs(spark, "topic_replay", out_dir)

    def replay(name: str) -> DataFrame:
        records = replayed(archived(out, read_table(spark, tables_dir, name), name), first, last)
        written = out.table(records, f"replay/{name}")
        topic = F.col("msg_topic") if "msg_topic" in records.columns else F.lit(None).cast("string")
        return written.select(F.lit(name).alias("source"), "replay_no", topic.alias("msg_topic"), "msg_partition", "msg_offset",
                              "msg_time", "msg_key")

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return functools.reduce(DataFrame.unionByName, pool.map(replay, TOPIC_TABLES))


# Reference SQL (DuckDB dialect) over the tables registered as views.

_MANY_TOPICS = ("member_log", "design_votes", "pref_events", "app_purchases")
ARCHIVE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS source, msg_topic, msg_partition, msg_time::date AS archive_date, count(*) AS records,
  min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, min(msg_time) AS first_time, max(msg_time) AS last_time
FROM (SELECT DISTINCT {'msg_topic' if name in _MANY_TOPICS else 'NULL::varchar AS msg_topic'}, msg_partition, msg_offset, msg_time FROM {name})
GROUP BY ALL""" for name in TOPIC_TABLES)

REPLAY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS source, row_number() OVER (ORDER BY msg_time, msg_topic, msg_partition, msg_offset) AS replay_no, *
FROM (SELECT DISTINCT {'msg_topic' if name in _MANY_TOPICS else 'NULL::varchar AS msg_topic'}, msg_partition, msg_offset, msg_time, msg_key FROM {name}
  WHERE msg_time::date BETWEEN '2025-04-14' AND '2025-04-16')""" for name in TOPIC_TABLES)
