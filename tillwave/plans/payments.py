"""Online orders matched with their payments.

An order and a payment match when they carry the same order number and the
payment time lies within one hour of the order time, before or after, both
ends included.  Event times come from the payloads; records without one are
quarantined.  Both sides are also dealt out by hour of the order time, so an
order number with very many records is spread over its hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.operators.interval import interval_join
from tillwave.operators.quarantine import rejected_records, split_by_checks
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import arrival_order, distinct_records, read_table, record_identity

BAND = dt.timedelta(hours=1)

JOINED_COLUMNS = ["msg_key", "online_order_number", "order_date_time", "payment_date_time",
                  "payment_method", "payment_number", "total_amount", "username"]


def timed_orders(orders: DataFrame) -> DataFrame:
    valid = split_by_checks(distinct_records(orders),
                            {"order_date_time_missing": F.col("order_date_time").isNull()}).valid
    return valid.where(F.col("online_order_number").isNotNull()).select(
        F.col("online_order_number").alias("o_number"), F.col("order_date_time").alias("o_time"),
        F.col("total_amount").alias("o_amount"), F.col("username").alias("o_user"))


def timed_payments(payments: DataFrame) -> DataFrame:
    valid = split_by_checks(distinct_records(payments),
                            {"payment_date_time_missing": F.col("payment_date_time").isNull()}).valid
    return valid.where(F.col("online_order_number").isNotNull()).select(
        F.col("online_order_number").alias("p_number"), F.col("payment_date_time").alias("p_time"),
        F.col("payment_method").alias("p_method"), F.col("payment_number").alias("p_payment"))


def match_payments(orders: DataFrame, payments: DataFrame, how: str = "inner",
                   band: dt.timedelta = BAND) -> DataFrame:
    """Order-payment pairs (``inner``), plus unpaid orders (``left``), plus
    payments without an order (``full``).  A payment without an order has a
    null order number and time, and a total amount of 0."""
    joined = interval_join(timed_orders(orders), timed_payments(payments), "o_number", "p_number",
                           "o_time", "p_time", before=band, after=band, how=how)
    return joined.select(
        F.coalesce(F.col("o_number"), F.col("p_number")).alias("msg_key"),
        F.col("o_number").alias("online_order_number"),
        F.col("o_time").alias("order_date_time"),
        F.col("p_time").alias("payment_date_time"),
        F.col("p_method").alias("payment_method"),
        F.col("p_payment").alias("payment_number"),
        F.when(F.col("o_number").isNull(), F.lit(0)).otherwise(F.col("o_amount")).alias("total_amount"),
        F.col("o_user").alias("username"))


def payment_delays(orders: DataFrame, payments: DataFrame, band: dt.timedelta = BAND) -> DataFrame:
    """Per payment method (blanks trimmed, upper-cased; null kept), over the
    matched order-payment pairs: how many, and the delay from order to
    payment in seconds - mean, least, greatest - with the number paid before
    their order."""
    pairs = match_payments(orders, payments, "inner", band)
    delay = F.unix_seconds("payment_date_time") - F.unix_seconds("order_date_time")
    return (pairs.select(F.upper(F.trim("payment_method")).alias("payment_method"), delay.alias("delay"))
            .groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("payments"), F.avg("delay").alias("avg_delay_seconds"),
                 F.min("delay").alias("min_delay_seconds"), F.max("delay").alias("max_delay_seconds"),
                 F.count(F.when(F.col("delay") < 0, F.lit(1))).alias("paid_before_order")))


def settlement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order number: its orders, its payments, those within an hour of an order, and what follows from them.

    Orders are reduced to their first and last time in each hour.  A payment lies
    within an hour of any order of its own hour, and of the hours beside it their
    nearest order decides.  So no payment is compared with single orders, however
    many records an order number has.
    """
    number, hour = F.col("online_order_number"), F.col("hour")
    orders, payments = (distinct_records(side.where(number.isNotNull())) for side in (orders, payments))

    def hour_of(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(3_600_000_000))

    hours = (orders.where("order_date_time IS NOT NULL").groupBy(number, hour_of("order_date_time").alias("hour"))
             .agg(F.min("order_date_time").alias("first"), F.max("order_date_time").alias("last")))
    near = (hours.select(number, F.explode(F.array(hour - 1, hour, hour + 1)).alias("near_hour"), "hour", "first", "last")
            .groupBy(number, F.col("near_hour").alias("hour"))
            .agg(F.max(hour == F.col("near_hour")).alias("same_hour"),
                 F.max(F.when(hour < F.col("near_hour"), F.col("last"))).alias("order_before"),
                 F.min(F.when(hour > F.col("near_hour"), F.col("first"))).alias("order_after")))
    paid, band = F.col("payment_date_time"), F.make_dt_interval(hours=F.lit(1))
    matched = F.col("same_hour") | (F.col("order_before") >= paid - band) | (F.col("order_after") <= paid + band)
    paid_orders = (payments.withColumn("hour", hour_of("payment_date_time")).join(near, ["online_order_number", "hour"], "left")
                   .groupBy(number).agg(F.count(F.lit(1)).alias("payments"), F.count_if(matched).alias("matched_payments")))
    placed = orders.groupBy(number).agg(F.count(F.lit(1)).alias("order_records"),
                                        F.max_by("total_amount", F.struct(*arrival_order())).alias("total_amount"))
    counts = ["order_records", "payments", "matched_payments"]
    both = placed.join(paid_orders, "online_order_number", "full").fillna(0, counts)
    status = (F.when(F.col("order_records") == 0, "no_order").when(F.col("payments") == 0, "unpaid")
              .when(F.col("matched_payments") == 0, "unmatched").when(F.col("payments") == 1, "paid").otherwise("paid_again"))
    return both.select(number, "order_records", "total_amount", "payments", "matched_payments", status.alias("status"))


# Jobs over a folder of topic tables.  Each quarantines the records without
# an event time and publishes the joined rows keyed by order number.

def _job(spark: SparkSession, tables_dir: str, how: str, job: str, out_dir: str | None) -> DataFrame:
    use_utc(spark)
    out = Outputs(spark, job, out_dir)
    orders = read_table(spark, tables_dir, "web_orders")
    payments = read_table(spark, tables_dir, "web_payments")
    out.quarantine(rejected_records(orders, {"order_date_time_missing": F.col("order_date_time").isNull()},
                                    record_identity(orders)), "quarantine_orders")
    out.quarantine(rejected_records(payments, {"payment_date_time_missing": F.col("payment_date_time").isNull()},
                                    record_identity(payments)), "quarantine_payments")
    return out.table(match_payments(orders, payments, how=how), "matches")


def order_payment_inner(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(spark, tables_dir, "inner", "order_payment_inner", out_dir)


def order_payment_left(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(spark, tables_dir, "left", "order_payment_left", out_dir)


def order_payment_outer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(spark, tables_dir, "full", "order_payment_outer", out_dir)


def payment_delay_by_method(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How quickly each payment method follows its order, written as a table."""
    use_utc(spark)
    out = Outputs(spark, "payment_delay_by_method", out_dir)
    delays = payment_delays(read_table(spark, tables_dir, "web_orders"), read_table(spark, tables_dir, "web_payments"))
    return out.table(delays, "payment_delays")


def payment_reconciliation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which orders are paid, unpaid, paid again or at the wrong time, and which payments have no order."""
    use_utc(spark)
    settled = settlement(read_table(spark, tables_dir, "web_orders"), read_table(spark, tables_dir, "web_payments"))
    return Outputs(spark, "payment_reconciliation", out_dir).table(settled, "settlement")


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

def _match_sql(join: str) -> str:
    return f"""
WITH o AS (
  SELECT DISTINCT msg_partition, msg_offset, online_order_number, order_date_time, total_amount, username
  FROM web_orders WHERE order_date_time IS NOT NULL AND online_order_number IS NOT NULL
), p AS (
  SELECT DISTINCT msg_partition, msg_offset, online_order_number, payment_date_time, payment_method,
         payment_number
  FROM web_payments WHERE payment_date_time IS NOT NULL AND online_order_number IS NOT NULL
)
SELECT coalesce(o.online_order_number, p.online_order_number) AS msg_key, o.online_order_number,
       o.order_date_time, p.payment_date_time, p.payment_method, p.payment_number,
       CASE WHEN o.online_order_number IS NULL THEN 0 ELSE o.total_amount END AS total_amount, o.username
FROM o {join} p ON o.online_order_number = p.online_order_number
  AND p.payment_date_time BETWEEN o.order_date_time - INTERVAL 1 HOUR AND o.order_date_time + INTERVAL 1 HOUR
"""


MATCHED_SQL = _match_sql("JOIN")
MATCHED_LEFT_SQL = _match_sql("LEFT JOIN")
MATCHED_FULL_SQL = _match_sql("FULL JOIN")

PAYMENT_DELAYS_SQL = f"""
WITH m AS ({_match_sql("JOIN")})
SELECT upper(trim(payment_method)) AS payment_method, count(*) AS payments,
       avg(epoch(payment_date_time) - epoch(order_date_time)) AS avg_delay_seconds,
       CAST(min(epoch(payment_date_time) - epoch(order_date_time)) AS BIGINT) AS min_delay_seconds,
       CAST(max(epoch(payment_date_time) - epoch(order_date_time)) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE payment_date_time < order_date_time) AS paid_before_order
FROM m GROUP BY upper(trim(payment_method))
"""

SETTLEMENT_SQL = """
WITH o AS (SELECT * FROM web_orders WHERE online_order_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1),
p AS (SELECT *, EXISTS (SELECT 1 FROM o WHERE o.online_order_number = w.online_order_number AND w.payment_date_time
    BETWEEN o.order_date_time - INTERVAL 1 HOUR AND o.order_date_time + INTERVAL 1 HOUR) AS matched
  FROM web_payments w WHERE online_order_number IS NOT NULL QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1),
os AS (SELECT online_order_number, count(*) AS n, arg_max_null(total_amount, (msg_time, msg_partition, msg_offset)) AS total_amount FROM o GROUP BY ALL),
ps AS (SELECT online_order_number, count(*) AS n, count(*) FILTER (matched) AS matched FROM p GROUP BY ALL)
SELECT online_order_number, coalesce(os.n, 0) AS order_records, total_amount, coalesce(ps.n, 0) AS payments,
  coalesce(matched, 0) AS matched_payments,
  CASE WHEN os.n IS NULL THEN 'no_order' WHEN ps.n IS NULL THEN 'unpaid' WHEN matched = 0 THEN 'unmatched'
       WHEN ps.n = 1 THEN 'paid' ELSE 'paid_again' END AS status
FROM os FULL JOIN ps USING (online_order_number)
"""
