"""Changelog topics kept as written tables, resumably.

Each micro-batch is reduced to the last record of every key, within each task
before the shuffle, and the table takes up those that arrived later than what
it has.  Deleted keys stay as such, so that an older record that comes late
does not bring them back.  Records that lack a field go to the quarantine of
their batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.operators.quarantine import split_by_checks
from tillwave.plans.customers import CART_TOPIC, ITEM_KEYS, WISHLIST_TOPIC, item_maps
from tillwave.plans.members import PREMIUM_USER, SUBSCRIPTION_USER
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sinks.versions import POSITION, VersionedTable
from tillwave.sources.topics import arrival_order
from tillwave.streaming.runner import run_to_end
from tillwave.streaming.sources import stream_table

Prepare = Callable[[DataFrame], DataFrame]


def _run(spark: SparkSession, tables_dir: str, topic_table: str, job: str, prepare: Prepare, checks: dict[str, Column],
         keys: list[str], value: str, value_type: str, deleted: Column, out_dir: str | None,
         max_files_per_trigger: int | None) -> DataFrame:
    """The last ``value`` of each of ``keys``, without those whose last record is ``deleted``."""
    use_utc(spark)
    out = Outputs(spark, job, out_dir)
    schema = ", ".join([*[f"{key} string" for key in keys], f"{value} {value_type}", "deleted boolean", POSITION])
    table, at = VersionedTable(out, "table", schema, keys), F.struct(*arrival_order())

    def take(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        split = split_by_checks(batch, checks)
        split.rejected.write.mode("overwrite").parquet(out.path(f"quarantine/batch_id={number}"))
        last = split.valid.groupBy(*keys).agg(F.max_by(value, at).alias(value), F.max_by(deleted, at).alias("deleted"),
                                              F.max(at).alias("position"))
        table.upsert(last, number)
        batch.unpersist()

    records = prepare(stream_table(spark, tables_dir, topic_table, max_files_per_trigger=max_files_per_trigger))
    run_to_end(records, out.path("_checkpoint"), foreach_batch=take)
    return table.current().where(~F.col("deleted")).select(*keys, value)


def _user_changelog(topic: str) -> Prepare:
    def prepare(log: DataFrame) -> DataFrame:
        return log.where((F.col("msg_topic") == F.lit(topic)) & F.col("msg_key").isNotNull())
    return prepare


def subscription_user_table_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscription durations per user, merged batch by batch (insert, update, delete on tombstone)."""
    table = _run(spark, tables_dir, "member_log", "subscription_user_table_stream",
                 _user_changelog(SUBSCRIPTION_USER), {}, ["msg_key"], "duration", "string",
                 F.col("tombstone"), out_dir, max_files_per_trigger)
    return table.select(F.col("msg_key").alias("username"), "duration")


def premium_user_table_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Premium levels per user, merged batch by batch (insert, update, delete on tombstone)."""
    table = _run(spark, tables_dir, "member_log", "premium_user_table_stream",
                 _user_changelog(PREMIUM_USER), {}, ["msg_key"], "level", "string",
                 F.col("tombstone"), out_dir, max_files_per_trigger)
    return table.select(F.col("msg_key").alias("username"), "level")


def _preference_records(events: DataFrame) -> DataFrame:
    return events.where(F.col("customer_id").isNotNull() & F.col("msg_topic").isin(CART_TOPIC, WISHLIST_TOPIC))


def customer_preferences_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Cart and wishlist items per customer, upserted batch by batch, as the two maps."""
    checks = {"item_name_missing": F.col("item_name").isNull(),
              "event_date_time_missing": F.col("event_date_time").isNull()}
    items = _run(spark, tables_dir, "pref_events", "customer_preferences_stream", _preference_records,
                 checks, ITEM_KEYS, "event_date_time", "timestamp", F.lit(False),
                 out_dir, max_files_per_trigger)
    return item_maps(items)
