"""Premium and subscription offers on a stream: each purchase meets the user table as it stood when it was made.

The user records of a day and its purchases with the states of that day are
kept; the states in force when a day begins come from a table of validity
ranges.  So new records cost the days they fall on, and a late change of a user
still reaches the purchases after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.plans import members
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records
from tillwave.streaming.buckets import kept_by_day
from tillwave.streaming.sources import stream_table


def _run(rule: members.OfferRule, job: str, spark: SparkSession, tables_dir: str, out_dir: str | None,
         max_files_per_trigger: int | None, checks: dict[str, Column] | None = None) -> DataFrame:
    use_utc(spark)
    out = Outputs(spark, job, out_dir)
    log = stream_table(spark, tables_dir, "member_log", max_files_per_trigger=max_files_per_trigger)
    kept = kept_by_day(out, log, F.col("msg_time"), {
        "users": lambda records, done: rule.users(distinct_records(records)),
        "states": lambda records, done: members.day_end_states(done["users"], rule),
        "purchases": lambda records, done: members.purchases_of_day(distinct_records(records), done["users"], rule),
    }, checks=checks)
    made = members.answered(kept["purchases"], members.state_ranges(kept["states"]), rule)
    return members.publish_offers(out, made, rule)


def premium_offer_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Offers to those who were gold or diamond members at the time of purchase."""
    unleveled = (F.col("msg_topic") == F.lit(members.PREMIUM_USER)) & ~F.col("tombstone") & F.col("level").isNull()
    return _run(members.PREMIUM_OFFERS, "premium_offer_stream", spark, tables_dir, out_dir, max_files_per_trigger,
                {"level_missing": unleveled})


def premium_offer_left_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """An answer to every purchase: the premium level, or ``Free``."""
    return _run(members.PREMIUM_OR_FREE_OFFERS, "premium_offer_left_stream", spark, tables_dir, out_dir, max_files_per_trigger)


def premium_offer_global_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Offers from a table that only ever takes up premium levels; its records are written to ``users`` and read from there."""
    return _run(members.LAST_PREMIUM_LEVEL_OFFERS, "premium_offer_global_stream", spark, tables_dir, out_dir, max_files_per_trigger)


def subscription_offer_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscription offers with the duration at the time of purchase."""
    return _run(members.SUBSCRIPTION_OFFERS, "subscription_offer_stream", spark, tables_dir, out_dir, max_files_per_trigger)
