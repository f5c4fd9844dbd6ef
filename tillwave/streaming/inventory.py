"""Stock moves on a stream: windowed net change and resumable totals.

A move counts in a window unless an earlier record of its topic partition had
already reached the window's end.  Moves are kept by ranges of offsets, and each
range gives two small tables: the greatest event time of each partition in it,
and the net change per item and window of the moves that no record of the same
range had closed the window for.  What the ranges before had closed shows when
the two are put together.  So a batch costs the ranges that it has moves of,
closed windows are not computed again, and the result is that of the batch job,
however late a partition is delivered.

Resumable totals count every move exactly once however often it is
delivered and however often the job stops: a ledger of the offsets received
tells repeated records, and each micro-batch's change per item and its
quarantine are written to folders named by its batch id, so a replayed batch
overwrites its own output.  The table is the sum of the changes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwave.operators.quarantine import nulls, split_by_checks
from tillwave.operators.windows import open_window_rows
from tillwave.plans.inventory import HOP, WINDOW, signed_quantity
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records
from tillwave.streaming.buckets import Compute, kept_in_parts
from tillwave.streaming.ledger import each_record_once
from tillwave.streaming.sources import stream_table

RANGE = "offset_range"
RANGE_SIZE = 1 << 17


def _clocks(moves: DataFrame, _: Mapping[str, DataFrame]) -> DataFrame:
    """The greatest event time of each topic partition in each range."""
    return moves.groupBy("msg_partition", RANGE).agg(F.max("transaction_time").alias("reached"))


def _open_sums(slide: str | None) -> Compute:
    """Net change per item and window of the moves whose window no earlier record of their range had closed."""
    def compute(moves: DataFrame, _: Mapping[str, DataFrame]) -> DataFrame:
        earlier = Window.partitionBy("msg_partition", RANGE).orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
        timed = distinct_records(moves).withColumn("stream_time", F.max("transaction_time").over(earlier))
        rows = open_window_rows(timed.where(F.col("item").isNotNull()), "transaction_time", WINDOW, slide)
        return rows.groupBy("item", "window_start", "window_end", "msg_partition", RANGE).agg(
            F.sum(signed_quantity(F.col("type"), F.col("quantity"))).alias("net_quantity"))
    return compute


def _windowed_job(spark: SparkSession, tables_dir: str, job: str, slide: str | None,
                  out_dir: str | None, max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    moves = stream_table(spark, tables_dir, "stock_moves", max_files_per_trigger=max_files_per_trigger)
    kept = kept_in_parts(Outputs(spark, job, out_dir), moves, RANGE, F.expr(f"CAST(msg_offset div {RANGE_SIZE} AS INT)"),
                         {"clocks": _clocks, "sums": _open_sums(slide)}, checks=nulls("type", "transaction_time"))
    before = Window.partitionBy("msg_partition").orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    clocks = kept["clocks"].select("msg_partition", RANGE, F.max("reached").over(before).alias("reached"))
    return (kept["sums"].join(clocks, ["msg_partition", RANGE])
            .where(F.col("reached").isNull() | (F.col("window_end") > F.col("reached")))
            .groupBy("item", "window_start", "window_end").agg(F.sum("net_quantity").alias("net_quantity")))


def inventory_tumbling_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Net change per item and hour of the moves that came before their hour had closed."""
    return _windowed_job(spark, tables_dir, "inventory_tumbling_stream", None, out_dir, max_files_per_trigger)


def inventory_hopping_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Net change per item and each hour that begins every 20 minutes, as for whole hours."""
    return _windowed_job(spark, tables_dir, "inventory_hopping_stream", HOP, out_dir, max_files_per_trigger)


MOVE_CHECKS = ("item", "type")


def _write_item_changes(out: Outputs):
    def write(moves: DataFrame, number: int) -> None:
        split = split_by_checks(moves, nulls(*MOVE_CHECKS))
        split.rejected.write.mode("overwrite").parquet(out.path(f"quarantine/batch_id={number}"))
        changes = split.valid.groupBy("item").agg(
            F.sum(signed_quantity(F.col("type"), F.col("quantity"))).alias("net_quantity"))
        changes.write.mode("overwrite").parquet(out.path(f"changes/batch_id={number}"))
    return write


def stock_totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """The output table: net quantity per item, the sum of all batch changes."""
    return spark.read.parquet(changes_path).groupBy("item").agg(F.sum("net_quantity").alias("net_quantity"))


def resumable_stock_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the moves available now into the totals table, resuming from
    the saved progress of earlier runs with the same ``out_dir``."""
    use_utc(spark)
    out = Outputs(spark, "resumable_stock_totals", out_dir)
    moves = stream_table(spark, tables_dir, "stock_moves", max_files_per_trigger=max_files_per_trigger)
    each_record_once(out, moves, _write_item_changes(out))
    return stock_totals(spark, out.path("changes"))
