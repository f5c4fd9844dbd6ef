"""Order routing as orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.plans.commodity import ROUTE_COLUMNS, all_routes, checked_orders, route_with_quarantine
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.streaming.ledger import each_record_once
from tillwave.streaming.sources import stream_table


def commodity_routing_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """All five outputs and the quarantine, each in its own folder; fraud rows also go to the audit table.

    Only new orders are routed; a ledger of offsets tells copies however late they come.
    """
    use_utc(spark)
    out = Outputs(spark, "commodity_routing_stream", out_dir)
    orders = stream_table(spark, tables_dir, "order_events", max_files_per_trigger=max_files_per_trigger)

    def routed(records: DataFrame) -> DataFrame:
        return route_with_quarantine(checked_orders(records, require_location=True), all_routes())

    each_record_once(out, orders, lambda new, number: routed(new).write.mode("overwrite").partitionBy("route").parquet(
        out.path(f"routes/batch_id={number}")))
    schema = routed(spark.createDataFrame([], orders.schema)).schema
    back = spark.read.schema(schema).parquet(out.path("routes"))
    out.audit(back.where(F.col("route") == F.lit("fraud")).drop("reasons"), "fraud")
    return back.where(F.col("route") != F.lit("quarantine")).select(*ROUTE_COLUMNS)
