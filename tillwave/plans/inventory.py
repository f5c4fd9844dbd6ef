"""Stock moves: totals per item, hourly windows and late-move reports.

Stock moves are keyed by item.  A move of type ``ADD`` (case ignored, not
trimmed) adds its quantity; every other type subtracts it.  Windowed totals
use the payload's ``transaction_time`` as event time and leave a move out of
a window that had already closed when it arrived (zero grace, decided per
topic partition in offset order, see :mod:`tillwave.operators.windows`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.timefmt import iso_seconds
from tillwave.operators.prefix import Fold, running_fold, time_bucket
from tillwave.operators.quarantine import rejected_records, split_by_checks
from tillwave.operators.windows import open_window_rows, with_stream_time
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs, keyed_json
from tillwave.sources.topics import arrival_order, distinct_records, read_table, record_identity

WINDOW = "1 hour"
HOP = "20 minutes"
BUCKET_SECONDS = 60


def signed_quantity(type_col: Column, quantity: Column) -> Column:
    """+quantity for ``ADD`` in any case (untrimmed), -quantity otherwise."""
    return F.when(F.upper(type_col) == F.lit("ADD"), quantity).otherwise(-quantity)


def _typed(moves: DataFrame) -> DataFrame:
    """Distinct moves with a type (null types are quarantined)."""
    return split_by_checks(distinct_records(moves), {"type_missing": F.col("type").isNull()}).valid


def gross_by_item(moves: DataFrame) -> DataFrame:
    """Total quantity moved per item, whatever the move type."""
    return (distinct_records(moves).where(F.col("item").isNotNull())
            .groupBy("item").agg(F.sum("quantity").alias("total_quantity")))


def net_by_item(moves: DataFrame) -> DataFrame:
    """Net stock change per item."""
    return (_typed(moves).where(F.col("item").isNotNull())
            .groupBy("item").agg(F.sum(signed_quantity(F.col("type"), F.col("quantity"))).alias("net_quantity")))


def net_updates(moves: DataFrame, *, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """After each move, its item's running net change (the table's successive values)."""
    recs = _typed(moves).where(F.col("item").isNotNull())
    folded = running_fold(recs, ["item"], arrival_order(), time_bucket(F.col("msg_time"), bucket_seconds),
                          [Fold("running_net", "sum", signed_quantity(F.col("type"), F.col("quantity")))])
    return folded.select("msg_partition", "msg_offset", "item", "running_net")


def _timed(moves: DataFrame) -> DataFrame:
    """Distinct moves with a type and an event time; the rest is quarantined."""
    checks = {"type_missing": F.col("type").isNull(),
              "transaction_time_missing": F.col("transaction_time").isNull()}
    return split_by_checks(distinct_records(moves), checks).valid


def windowed_net(moves: DataFrame, size: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Net change per item and window, leaving out moves whose window had closed."""
    timed = with_stream_time(_timed(moves), "transaction_time")
    rows = open_window_rows(timed.where(F.col("item").isNotNull()), "transaction_time", size, slide)
    return (rows.groupBy("item", "window_start", "window_end")
            .agg(F.sum(signed_quantity(F.col("type"), F.col("quantity"))).alias("net_quantity")))


def late_moves(moves: DataFrame, size: str = WINDOW) -> DataFrame:
    """Moves arriving after their window closed, with the window and stream time."""
    checks = {"transaction_time_missing": F.col("transaction_time").isNull()}
    timed = with_stream_time(split_by_checks(distinct_records(moves), checks).valid, "transaction_time")
    w = F.window(F.col("transaction_time"), size)
    return (timed.select("msg_partition", "msg_offset", "item",
                         F.col("transaction_time").alias("event_time"),
                         w.start.alias("window_start"), w.end.alias("window_end"), "stream_time")
            .where(F.col("window_end") <= F.col("stream_time")))


def hour_corrections(moves: DataFrame, size: str = WINDOW) -> DataFrame:
    """Item hours that missed late moves: the net change as published, and with the late moves."""
    timed = with_stream_time(_timed(moves), "transaction_time").where(F.col("item").isNotNull())
    w = F.window("transaction_time", size)
    rows = timed.select("item", w.start.alias("window_start"), w.end.alias("window_end"), "stream_time",
                        signed_quantity(F.col("type"), F.col("quantity")).alias("net"))
    late = F.coalesce(F.col("window_end") <= F.col("stream_time"), F.lit(False))
    return (rows.groupBy("item", "window_start", "window_end")
            .agg(F.count_if(late).alias("late_moves"), F.sum(F.when(~late, F.col("net"))).alias("published_net"),
                 F.sum("net").alias("corrected_net"))
            .where(F.col("late_moves") > 0))


def move_fields() -> dict:
    """The stock move payload with its JSON field names; the time as ISO text (UTC)."""
    return {"item": F.col("item"), "location": F.col("location"), "quantity": F.col("quantity"),
            "type": F.col("type"), "transactionTime": iso_seconds(F.col("transaction_time"))}


def move_messages(moves: DataFrame, key: str = "item") -> DataFrame:
    """Stock moves as keyed topic messages: the chosen key column and the
    move's JSON payload with every field present (nulls as JSON null)."""
    return keyed_json(distinct_records(moves), F.col(key), move_fields())


# Jobs over a folder of topic tables.

def _moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "stock_moves")


def _quarantine(out: Outputs, moves: DataFrame, *fields: str) -> None:
    checks = {f"{f}_missing": F.col(f).isNull() for f in fields}
    out.quarantine(rejected_records(moves, checks, record_identity(moves)))


def inventory_gross(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total quantity moved per item; with the same ``out_dir``, a later run publishes the totals that changed."""
    out = Outputs(spark, "inventory_gross", out_dir)
    return out.totals(gross_by_item(_moves(spark, tables_dir)), "totals", ["item"])


def inventory_net(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Net stock change per item, its changed totals published as for the gross ones."""
    out = Outputs(spark, "inventory_net", out_dir)
    moves = _moves(spark, tables_dir)
    _quarantine(out, moves, "type")
    return out.totals(net_by_item(moves), "totals", ["item"])


def inventory_net_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = Outputs(spark, "inventory_net_updates", out_dir)
    moves = _moves(spark, tables_dir)
    _quarantine(out, moves, "type")
    return out.table(net_updates(moves), "updates")


def _windowed_job(spark: SparkSession, tables_dir: str, job: str, slide: str | None,
                  out_dir: str | None) -> DataFrame:
    """Quarantine, persist the moves keyed by item and continue from them, then
    write the window totals (typed bounds) and report them to the audit table."""
    out = Outputs(spark, job, out_dir)
    moves = _moves(spark, tables_dir)
    _quarantine(out, moves, "type", "transaction_time")
    keyed = out.through(distinct_records(moves), "moves_by_item", "item")
    totals = out.table(windowed_net(keyed, WINDOW, slide), "window_totals")
    out.audit(totals, "window_totals")
    return totals


def inventory_tumbling(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _windowed_job(spark, tables_dir, "inventory_tumbling", None, out_dir)


def inventory_hopping(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _windowed_job(spark, tables_dir, "inventory_hopping", HOP, out_dir)


def late_stock_moves(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = Outputs(spark, "late_stock_moves", out_dir)
    moves = _moves(spark, tables_dir)
    _quarantine(out, moves, "transaction_time")
    return out.table(late_moves(moves), "late_moves")


def inventory_hour_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = Outputs(spark, "inventory_hour_corrections", out_dir)
    moves = _moves(spark, tables_dir)
    _quarantine(out, moves, "type", "transaction_time")
    return out.table(hour_corrections(moves), "corrections")


def keyed_sink(spark: SparkSession, tables_dir: str, key: str = "item", out_dir: str | None = None) -> DataFrame:
    """Write stock moves as a keyed JSON topic and return what reads back."""
    out = Outputs(spark, "keyed_sink", out_dir)
    written = out.keyed(distinct_records(_moves(spark, tables_dir)), "stock-moves", F.col(key), move_fields())
    return written.select("msg_partition", "msg_offset", "key", "value")


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

_MOVES_SQL = """
WITH rec AS (
  SELECT * FROM stock_moves QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1
)
"""

_SIGNED = "CASE WHEN upper(type) = 'ADD' THEN quantity ELSE -quantity END"

GROSS_BY_ITEM_SQL = _MOVES_SQL + """
SELECT item, sum(quantity) AS total_quantity FROM rec WHERE item IS NOT NULL GROUP BY item
"""

NET_BY_ITEM_SQL = _MOVES_SQL + f"""
SELECT item, sum({_SIGNED}) AS net_quantity FROM rec
WHERE item IS NOT NULL AND type IS NOT NULL GROUP BY item
"""

HOUR_CORRECTIONS_SQL = _MOVES_SQL + f"""
, timed AS (SELECT *, {_SIGNED} AS net, time_bucket(INTERVAL 1 HOUR, transaction_time) AS window_start,
  max(transaction_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM rec WHERE type IS NOT NULL AND transaction_time IS NOT NULL),
hours AS (SELECT *, window_start + INTERVAL 1 HOUR AS window_end,
  coalesce(window_start + INTERVAL 1 HOUR <= stream_time, false) AS late FROM timed WHERE item IS NOT NULL)
SELECT item, window_start, window_end, count(*) FILTER (late) AS late_moves,
  sum(net) FILTER (NOT late) AS published_net, sum(net) AS corrected_net
FROM hours GROUP BY ALL HAVING late_moves > 0
"""

NET_UPDATES_SQL = _MOVES_SQL + f"""
SELECT msg_partition, msg_offset, item,
       sum({_SIGNED}) OVER (PARTITION BY item ORDER BY msg_time, msg_partition, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net
FROM rec WHERE item IS NOT NULL AND type IS NOT NULL
"""

_STREAM_TIME_SQL = """
, st AS (
  SELECT *, max(transaction_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM rec WHERE transaction_time IS NOT NULL {extra}
)
"""

TUMBLING_NET_SQL = _MOVES_SQL + _STREAM_TIME_SQL.format(extra="AND type IS NOT NULL") + f"""
, w AS (SELECT *, to_timestamp(floor(epoch(transaction_time) / 3600) * 3600) AS window_start FROM st)
SELECT item, window_start, window_start + INTERVAL 1 HOUR AS window_end, sum({_SIGNED}) AS net_quantity
FROM w WHERE item IS NOT NULL AND (stream_time IS NULL OR window_start + INTERVAL 1 HOUR > stream_time)
GROUP BY item, window_start
"""

HOPPING_NET_SQL = _MOVES_SQL + _STREAM_TIME_SQL.format(extra="AND type IS NOT NULL") + f"""
, w AS (
  SELECT *, to_timestamp(floor(epoch(transaction_time) / 1200) * 1200 - k * 1200) AS window_start
  FROM st, (SELECT unnest([0, 1, 2]) AS k)
)
SELECT item, window_start, window_start + INTERVAL 1 HOUR AS window_end, sum({_SIGNED}) AS net_quantity
FROM w WHERE item IS NOT NULL AND (stream_time IS NULL OR window_start + INTERVAL 1 HOUR > stream_time)
GROUP BY item, window_start
"""

LATE_MOVES_SQL = _MOVES_SQL + _STREAM_TIME_SQL.format(extra="") + """
, w AS (SELECT *, to_timestamp(floor(epoch(transaction_time) / 3600) * 3600) AS window_start FROM st)
SELECT msg_partition, msg_offset, item, transaction_time AS event_time, window_start,
       window_start + INTERVAL 1 HOUR AS window_end, stream_time
FROM w WHERE window_start + INTERVAL 1 HOUR <= stream_time
"""

MOVE_MESSAGES_SQL = _MOVES_SQL + """
SELECT msg_partition, msg_offset, item AS key,
       json_object('item', item, 'location', location, 'quantity', quantity, 'type', type,
                   'transactionTime', strftime(transaction_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')) AS value
FROM rec
"""
