"""Requests from the shop and the trace of ordered lines.

Payments and app purchases arrive as requests; each gets a number derived from
the request, so that a retry gets the same one, and is published to its topic.
The trace follows every requested order line to the outputs it must reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.keys import prefixed_code
from tillwave.operators.quarantine import nulls, rejected_records, split_by_checks
from tillwave.plans.commodity import is_plastic
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records, read_table, record_identity

#: Number prefix of each endpoint.
PREFIXES = {"payment": "PAY-", "purchase-mobile": "CP-MOBILE-", "purchase-web": "CP-WEB-"}


def _of(endpoint: str, value: Column) -> Column:
    return F.when(F.col("endpoint") == F.lit(endpoint), value)


def _request_checks() -> dict[str, Column]:
    return {"endpoint_unknown": ~F.coalesce(F.col("endpoint").isin(*PREFIXES), F.lit(False)),
            "location_missing": _of("purchase-mobile", F.col("location").isNull())}


def numbered_requests(requests: DataFrame) -> DataFrame:
    """One row per usable request with its number; fields of other endpoints are null."""
    valid = split_by_checks(requests.dropDuplicates(["request_id"]), _request_checks()).valid
    purchase = F.col("endpoint") != F.lit("payment")
    paid_at = F.coalesce(F.col("payment_date_time"), F.date_trunc("second", "received_at"))
    return valid.select(
        "request_id", "endpoint",
        F.coalesce(*[_of(e, prefixed_code(p, F.col("request_id"))) for e, p in PREFIXES.items()]).alias("number"),
        _of("payment", F.col("online_order_number")).alias("online_order_number"),
        _of("payment", paid_at).alias("payment_date_time"),
        _of("payment", F.col("payment_method")).alias("payment_method"),
        F.when(purchase, F.col("purchase_amount")).alias("purchase_amount"),
        _of("purchase-web", F.col("browser")).alias("browser"),
        _of("purchase-mobile", F.col("mobile_app_version")).alias("mobile_app_version"),
        F.when(purchase, F.col("operating_system")).alias("operating_system"),
        _of("purchase-mobile", F.col("location.latitude")).alias("latitude"),
        _of("purchase-mobile", F.col("location.longitude")).alias("longitude"))


def shop_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payments published keyed by online order number, purchases by their own number."""
    use_utc(spark)
    out = Outputs(spark, "shop_intake", out_dir)
    requests = read_table(spark, tables_dir, "shop_requests")
    out.quarantine(rejected_records(requests, _request_checks(), ["request_id"]))
    numbered = out.table(numbered_requests(requests), "requests")
    for endpoint, topic, key, names in (
            ("payment", "online-payment", "online_order_number",
             ["number", "online_order_number", "payment_date_time", "payment_method"]),
            ("purchase-mobile", "customer-purchase-mobile", "number",
             ["number", "purchase_amount", "mobile_app_version", "operating_system", "latitude", "longitude"]),
            ("purchase-web", "customer-purchase-web", "number",
             ["number", "purchase_amount", "browser", "operating_system"])):
        out.keyed(numbered.where(F.col("endpoint") == F.lit(endpoint)), topic, F.col(key), {n: F.col(n) for n in names})
    return numbered


def line_trace(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Each requested or named order line with the number of its records on every output.

    Lines and records meet in one aggregation, without a join.
    """
    items = (requests.dropDuplicates(["request_id"]).where("request_id IS NOT NULL AND order_location IS NOT NULL")
             .select("request_id", "credit_card_number", F.posexplode("items").alias("line_no", "item"))
             .where(F.col("item").isNotNull()))
    due = F.when(F.col("credit_card_number").isNotNull(),
                 F.when(is_plastic(F.col("item.item_name")), F.lit("plastic")).otherwise(F.lit("not_plastic")))
    lines = items.select("request_id", "line_no", F.lit(True).alias("requested"), due.alias("due_route"),
                         F.lit(None).cast("string").alias("msg_topic"))
    topics = {"published": "order", "plastic": "pattern-plastic", "not_plastic": "pattern-notplastic"}
    named = (split_by_checks(distinct_records(events), nulls("request_id", "line_no")).valid
             .where(F.col("msg_topic").isin(*topics.values()))
             .select("request_id", "line_no", F.lit(False).alias("requested"), F.lit(None).cast("string").alias("due_route"),
                     "msg_topic"))
    traced = lines.unionByName(named).groupBy("request_id", "line_no").agg(
        F.max("requested").alias("requested"), F.max("due_route").alias("due_route"),
        *[F.count_if(F.col("msg_topic") == F.lit(topic)).alias(name) for name, topic in topics.items()])
    reached = [F.col(r) == F.coalesce(F.col("due_route") == F.lit(r), F.lit(False)).cast("long") for r in ("plastic", "not_plastic")]
    return traced.withColumn("ok", F.col("requested") & (F.col("published") == 1) & reached[0] & reached[1])


def order_line_trace(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    out = Outputs(spark, "order_line_trace", out_dir)
    events = read_table(spark, tables_dir, "line_events")
    out.quarantine(rejected_records(events, nulls("request_id", "line_no"), record_identity(events)))
    return out.table(line_trace(read_table(spark, tables_dir, "order_requests"), events), "trace")


# Reference SQL (DuckDB dialect) over the tables registered as views.

LINE_TRACE_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM order_requests),
pos AS (SELECT *, unnest(range(len(items))) AS i FROM req WHERE order_location IS NOT NULL),
line AS (SELECT request_id, i::int AS line_no,
  CASE WHEN credit_card_number IS NULL THEN NULL
       WHEN starts_with(lower(items[i + 1].item_name), 'plastic') THEN 'plastic' ELSE 'not_plastic' END AS due_route
  FROM pos WHERE items[i + 1] IS NOT NULL),
rec AS (SELECT DISTINCT msg_topic, msg_partition, msg_offset, request_id, line_no FROM line_events
        WHERE request_id IS NOT NULL AND line_no IS NOT NULL),
seen AS (SELECT request_id, line_no, count(*) FILTER (msg_topic = 'order') AS published,
  count(*) FILTER (msg_topic = 'pattern-plastic') AS plastic,
  count(*) FILTER (msg_topic = 'pattern-notplastic') AS not_plastic FROM rec GROUP BY ALL),
both_ AS (SELECT request_id, line_no, line.request_id IS NOT NULL AS requested, due_route,
  coalesce(published, 0) AS published, coalesce(plastic, 0) AS plastic, coalesce(not_plastic, 0) AS not_plastic
  FROM line FULL JOIN seen USING (request_id, line_no))
SELECT *, requested AND published = 1 AND plastic = (due_route IS NOT DISTINCT FROM 'plastic')::int
  AND not_plastic = (due_route IS NOT DISTINCT FROM 'not_plastic')::int AS ok FROM both_
"""
