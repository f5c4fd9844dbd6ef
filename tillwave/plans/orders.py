"""Order intake and the reward service.

Intake turns order requests (a location, a card and a list of lines) into
stored order headers and lines and one order event per line.  Each request
gets an order number derived from its request id, so a retried request gets
the same number and a rerun writes the same rows.  Every event carries a
``surpriseBonus`` header: 25 percent for places starting with A, else 15.

The reward service reads the order events back, takes the bonus from the last
``surpriseBonus`` header and answers each line with a processed message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from tillwave.functions.cards import mask_card
from tillwave.functions.headers import BONUS_HEADER, bonus_headers, header_digits, is_digits, last_header
from tillwave.functions.keys import letters_from
from tillwave.functions.numbers import INT_MAX, INT_MIN, wide_product
from tillwave.functions.timefmt import whole_seconds
from tillwave.operators.quarantine import Split, reasons_column, split_by_checks
from tillwave.operators.routing import Route, fan_out
from tillwave.plans import commodity
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records, read_table

ORDER_NUMBER_LENGTH = 8
BONUS_A, BONUS_OTHER = 25, 15


def surprise_bonus(location: Column) -> Column:
    """25 when the location's first character upper-cased is A, else 15."""
    return F.when(F.upper(F.substring(location, 1, 1)) == F.lit("A"), F.lit(BONUS_A)).otherwise(
        F.lit(BONUS_OTHER))


def order_number(request_id: Column, length: int = ORDER_NUMBER_LENGTH) -> Column:
    return letters_from(request_id, length)


def accepted_requests(requests: DataFrame) -> Split:
    """One row per request; requests with no item list or no location are set aside."""
    once = requests.dropDuplicates(["request_id"])
    return split_by_checks(once, {"items_missing": F.col("items").isNull(),
                                  "location_missing": F.col("order_location").isNull()})


def order_headers(accepted: DataFrame) -> DataFrame:
    """The order header table, keyed by request id."""
    return accepted.select(
        "request_id", order_number(F.col("request_id")).alias("order_number"), "order_location",
        whole_seconds(F.col("received_at")).alias("order_date_time"), "credit_card_number")


def order_lines(accepted: DataFrame) -> DataFrame:
    """One row per non-null list element, ``line_no`` counting from 0.

    An empty list gives no rows; a null element gives no row but keeps its
    position.
    """
    exploded = accepted.select(
        "request_id", "order_location", "credit_card_number", "received_at",
        F.posexplode("items").alias("line_no", "line"))
    return (exploded.where(F.col("line").isNotNull())
            .select("request_id", F.col("line_no").cast("int").alias("line_no"),
                    order_number(F.col("request_id")).alias("order_number"),
                    "order_location", "credit_card_number",
                    whole_seconds(F.col("received_at")).alias("order_date_time"),
                    F.col("line.item_name").alias("item_name"), F.col("line.price").alias("price"),
                    F.col("line.quantity").alias("quantity"),
                    surprise_bonus(F.col("order_location")).alias("surprise_bonus")))


def intake(requests: DataFrame) -> DataFrame:
    """Order lines with order number and bonus, one per requested line."""
    return order_lines(accepted_requests(requests).valid)


def line_events(lines: DataFrame) -> DataFrame:
    """Order events as published: keyed by order number, with the bonus header."""
    return lines.select(
        F.col("order_number").alias("msg_key"), bonus_headers(F.col("surprise_bonus")).alias("headers"),
        "request_id", "line_no", "order_number", "order_location", "credit_card_number", "order_date_time",
        "item_name", "price", "quantity", "surprise_bonus")


def line_table(lines: DataFrame) -> DataFrame:
    """The order line table: one row per (request_id, line_no), the header's key as foreign key."""
    return lines.select("request_id", "line_no", "item_name", "price", "quantity")


LINE_COLUMNS = ["request_id", "line_no", "order_number", "order_location", "credit_card_number",
                "order_date_time", "item_name", "price", "quantity", "surprise_bonus"]


def store_and_publish(out: Outputs, requests: DataFrame) -> DataFrame:
    """Quarantine unusable requests, write the header and line tables, and
    publish one event per line; returns the published events as read back.

    Requests are deduplicated once and written with their check results; the
    quarantine, the header table, the line table and the events are all
    derived from that written table, so the input is scanned and shuffled
    once.  Tables and events keep what earlier runs stored and take up only
    requests and lines that they lack, so none is stored twice.
    """
    checks = {"items_missing": F.col("items").isNull(), "location_missing": F.col("order_location").isNull()}
    checked = out.through(requests.dropDuplicates(["request_id"]).withColumn("reasons", reasons_column(checks)),
                          "requests_checked", "request_id")
    usable = F.size("reasons") == F.lit(0)
    out.add(checked.where(~usable), "quarantine", ["request_id"], [])
    accepted = checked.where(usable).drop("reasons")
    out.add(order_headers(accepted), "order_headers", ["request_id"], [])
    lines = order_lines(accepted)
    out.add(line_table(lines), "order_lines", ["request_id", "line_no"], [])
    return out.add(line_events(lines), "order_events", ["request_id", "line_no"], [])


REQUEST_ROUTE_SCHEMA = [
    ("request_id", LongType()),
    ("line_no", IntegerType()),
    ("order_number", StringType()),
    ("order_location", StringType()),
    ("item_name", StringType()),
    ("price", IntegerType()),
    ("quantity", IntegerType()),
    ("total_item_amount", LongType()),
    ("credit_card_number", StringType()),
]


def requests_to_routes(requests: DataFrame) -> DataFrame:
    """End to end: requests to order lines, then masked and routed five ways."""
    return route_lines(intake(requests))


def route_lines(lines: DataFrame) -> DataFrame:
    """Order lines with a card, masked and routed to the five commodity outputs."""
    kept = lines.where(F.col("credit_card_number").isNotNull()).withColumn(
        "credit_card_number", mask_card("credit_card_number"))
    total = wide_product(F.col("price"), F.col("quantity"))
    plastic = commodity.is_plastic(F.col("item_name"))
    loc = F.col("order_location")
    routes = [
        Route("plastic", plastic, {"total_item_amount": total}),
        Route("not_plastic", ~plastic, {"total_item_amount": total}),
        Route("reward", commodity.is_large(F.col("quantity")) & commodity.is_not_cheap(F.col("price")),
              {"price": F.col("price"), "quantity": F.col("quantity")}),
        Route("storage", F.lit(True), {"price": F.col("price"), "quantity": F.col("quantity"),
                                       "credit_card_number": F.col("credit_card_number")}),
        Route("fraud", commodity.is_fraud_suspect(loc), {"total_item_amount": total}),
    ]
    shared = {c: F.col(c) for c in ("request_id", "line_no", "order_number", "order_location", "item_name")}
    return fan_out(kept, routes, shared, REQUEST_ROUTE_SCHEMA)



def bonus_reply(events: DataFrame) -> DataFrame:
    """Bonus percentage and amount per order line, and its processed reply."""
    recs = distinct_records(events)
    pct = F.when(last_header("headers", BONUS_HEADER).isNull(), F.lit(0)).otherwise(
        header_digits("headers", BONUS_HEADER))
    amount = (pct.cast("double") / F.lit(100.0)) * F.col("price").cast("double") * F.col("quantity").cast("double")
    reply = F.concat(F.lit("Order "), F.coalesce(F.col("order_number"), F.lit("null")),
                     F.lit(", item "), F.coalesce(F.col("item_name"), F.lit("null")), F.lit(" processed"))
    return recs.select("msg_partition", "msg_offset", "order_number", "item_name",
                       pct.alias("bonus_percent"), amount.alias("bonus_amount"), reply.alias("reply"))


def validation_problems(events: DataFrame) -> DataFrame:
    """Each order record failing a check the order jobs rely on, with its problems."""
    recs = distinct_records(events)
    bonus = last_header("headers", BONUS_HEADER)
    total = wide_product(F.col("price"), F.col("quantity"))
    checks = {
        "card_missing": F.col("credit_card_number").isNull(),
        "location_missing": F.col("order_location").isNull(),
        "item_missing": F.col("item_name").isNull(),
        "bonus_unreadable": bonus.isNotNull() & ~is_digits(bonus),
        "amount_overflow": (total > F.lit(INT_MAX)) | (total < F.lit(INT_MIN)),
    }
    problems = reasons_column({k: F.coalesce(v, F.lit(False)) for k, v in checks.items()})
    return (recs.select("msg_partition", "msg_offset", "order_number", problems.alias("problems"))
            .where(F.size("problems") > 0))


def normalize_online_orders(orders: DataFrame) -> DataFrame:
    """Online orders with the username lower-cased (locale independent)."""
    return distinct_records(orders).select(
        "msg_partition", "msg_offset", "online_order_number", "order_date_time", "total_amount",
        F.lower("username").alias("username"))


def normalize_online_payments(payments: DataFrame) -> DataFrame:
    """Online payments; a missing payment time becomes the record time."""
    return distinct_records(payments).select(
        "msg_partition", "msg_offset", "online_order_number",
        F.coalesce(F.col("payment_date_time"), F.col("msg_time")).alias("payment_date_time"),
        "payment_method", "payment_number")


# Jobs over a folder of topic tables.

def order_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    out = Outputs(spark, "order_intake", out_dir)
    events = store_and_publish(out, read_table(spark, tables_dir, "order_requests"))
    return events.select(*LINE_COLUMNS)


def request_to_routes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Intake, then the five routed outputs from the published events, each to its own folder."""
    use_utc(spark)
    out = Outputs(spark, "request_to_routes", out_dir)
    events = store_and_publish(out, read_table(spark, tables_dir, "order_requests"))
    out.quarantine(events.where(F.col("credit_card_number").isNull())
                   .withColumn("reasons", F.array(F.lit("card_missing"))), "quarantine_lines")
    return out.routes(route_lines(events))


def order_bonus_reply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bonus per line; each reply published to the reply topic keyed by order number."""
    use_utc(spark)
    out = Outputs(spark, "order_bonus_reply", out_dir)
    replies = bonus_reply(read_table(spark, tables_dir, "order_events"))
    out.keyed(replies, "replies", F.col("order_number"), {"message": F.col("reply")})
    return replies


def order_event_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    out = Outputs(spark, "order_event_validation", out_dir)
    return out.table(validation_problems(read_table(spark, tables_dir, "order_events")), "quarantine")


def online_order_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return normalize_online_orders(read_table(spark, tables_dir, "web_orders"))


def online_payment_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return normalize_online_payments(read_table(spark, tables_dir, "web_payments"))


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

def _order_number_sql(seed: str, length: int = ORDER_NUMBER_LENGTH) -> str:
    """The order number rule of :func:`order_number` in SQL: letter i is
    ``A + byte_i mod 26`` over the SHA-256 digest of the decimal request id."""
    digest = f"sha256(CAST({seed} AS VARCHAR))"
    return " || ".join(f"chr(65 + CAST('0x' || substr({digest}, {2 * i + 1}, 2) AS INTEGER) % 26)"
                       for i in range(length))


_LINES_SQL = f"""
WITH req AS (
  SELECT * FROM order_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1
), pos AS (
  SELECT request_id, order_location, credit_card_number, received_at, items,
         unnest(range(len(items))) AS line_no
  FROM req WHERE items IS NOT NULL AND order_location IS NOT NULL
), lines AS (
  SELECT request_id, CAST(line_no AS INTEGER) AS line_no, {_order_number_sql("request_id")} AS order_number,
         order_location, credit_card_number, date_trunc('second', received_at) AS order_date_time,
         items[line_no + 1].item_name AS item_name, items[line_no + 1].price AS price,
         items[line_no + 1].quantity AS quantity,
         CASE WHEN upper(substr(order_location, 1, 1)) = 'A' THEN 25 ELSE 15 END AS surprise_bonus
  FROM pos WHERE items[line_no + 1] IS NOT NULL
)
"""

ORDER_LINES_SQL = _LINES_SQL + """
SELECT request_id, line_no, order_number, order_location, credit_card_number, order_date_time,
       item_name, price, quantity, surprise_bonus
FROM lines
"""

_REQUEST_ROUTE = """
SELECT '{route}' AS route, request_id, line_no, order_number, order_location, item_name,
       {price} AS price, {quantity} AS quantity, {total} AS total_item_amount, {card} AS credit_card_number
FROM m WHERE {where}
"""


def _request_route(route, where, price="NULL::INTEGER", quantity="NULL::INTEGER", total="NULL::BIGINT",
                   card="NULL::VARCHAR"):
    return _REQUEST_ROUTE.format(route=route, where=where, price=price, quantity=quantity, total=total, card=card)


REQUEST_ROUTES_SQL = _LINES_SQL + """
, m AS (
  SELECT *, regexp_replace(credit_card_number, '[0-9]{12}', '************') AS masked,
         CAST(price AS BIGINT) * quantity AS total,
         coalesce(regexp_matches(item_name, '^[Pp][Ll][Aa][Ss][Tt][Ii][Cc]'), false) AS plastic
  FROM lines WHERE credit_card_number IS NOT NULL
)
""" + " UNION ALL ".join([
    _request_route("plastic", "plastic", total="total"),
    _request_route("not_plastic", "NOT plastic", total="total"),
    _request_route("reward", "quantity > 200 AND NOT price < 100", price="price", quantity="quantity"),
    _request_route("storage", "true", price="price", quantity="quantity", card="masked"),
    _request_route("fraud", "starts_with(upper(order_location), 'C')", total="total"),
])

_EVENTS_SQL = """
WITH rec AS (
  SELECT *, list_filter(coalesce(headers, []), lambda h: h.key = 'surpriseBonus') AS bonus
  FROM order_events QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1
), b AS (
  SELECT *, CASE WHEN len(bonus) > 0 THEN bonus[len(bonus)].value END AS last_bonus FROM rec
)
"""

BONUS_REPLY_SQL = _EVENTS_SQL + """
SELECT msg_partition, msg_offset, order_number, item_name, pct AS bonus_percent,
       (CAST(pct AS DOUBLE) / CAST(100 AS DOUBLE)) * price * quantity AS bonus_amount,
       'Order ' || coalesce(order_number, 'null') || ', item ' || coalesce(item_name, 'null') || ' processed' AS reply
FROM (
  SELECT *, CASE WHEN last_bonus IS NULL THEN 0
                 WHEN regexp_full_match(hex(last_bonus), '(3[0-9])+') THEN TRY_CAST(decode(last_bonus) AS INTEGER)
            END AS pct
  FROM b
)
"""

VALIDATION_SQL = _EVENTS_SQL + """
SELECT msg_partition, msg_offset, order_number, problems FROM (
  SELECT msg_partition, msg_offset, order_number, list_sort(list_filter([
      CASE WHEN credit_card_number IS NULL THEN 'card_missing' END,
      CASE WHEN order_location IS NULL THEN 'location_missing' END,
      CASE WHEN item_name IS NULL THEN 'item_missing' END,
      CASE WHEN last_bonus IS NOT NULL AND NOT regexp_full_match(hex(last_bonus), '(3[0-9])+')
           THEN 'bonus_unreadable' END,
      CASE WHEN CAST(price AS BIGINT) * quantity NOT BETWEEN -2147483648 AND 2147483647
           THEN 'amount_overflow' END], lambda x: x IS NOT NULL)) AS problems
  FROM b
) WHERE len(problems) > 0
"""

ONLINE_ORDERS_SQL = """
SELECT DISTINCT msg_partition, msg_offset, online_order_number, order_date_time, total_amount,
       lower(username) AS username
FROM web_orders
"""

ONLINE_PAYMENTS_SQL = """
SELECT DISTINCT msg_partition, msg_offset, online_order_number,
       coalesce(payment_date_time, msg_time) AS payment_date_time, payment_method, payment_number
FROM web_payments
"""
