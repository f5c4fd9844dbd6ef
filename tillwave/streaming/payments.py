"""Orders and payments matched continuously.

New orders and payments cost the days within an hour of them: only these are
joined again.  So an unpaid order becomes a paid one when its payment arrives,
however late, and what no longer holds is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.timefmt import day_of
from tillwave.plans.payments import BAND, match_payments
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.streaming.buckets import DAY, kept_by_day
from tillwave.streaming.sources import stream_table

TOPICS = ("web_orders", "web_payments")


def _matches(records: DataFrame, _: Mapping[str, DataFrame]) -> DataFrame:
    """The full join of the given days; a match lies on the day of its order, a payment without one on its own."""
    orders, payments = (records.where(F.col("topic") == F.lit(topic)) for topic in TOPICS)
    return match_payments(orders, payments, how="full").withColumn(
        DAY, day_of(F.coalesce("order_date_time", "payment_date_time")))


def order_payment_outer_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Matched orders and payments, unpaid orders and payments without an order, among all that have arrived."""
    use_utc(spark)
    orders, payments = (stream_table(spark, tables_dir, topic, max_files_per_trigger=max_files_per_trigger)
                        .withColumn("topic", F.lit(topic)) for topic in TOPICS)
    kept = kept_by_day(Outputs(spark, "order_payment_outer_stream", out_dir), orders.unionByName(payments, allowMissingColumns=True),
                       F.coalesce("order_date_time", "payment_date_time"), {"matches": _matches}, near=BAND)
    return kept["matches"].drop(DAY)
