"""Order routing: one masked read of the order topic feeding several outputs.

The order topic carries one record per order line.  Before anything leaves
the routing job the card number is masked; records with no card (or, for the
jobs that route by place, no location) are quarantined.  The outputs are:

``pattern``      line totals (price times quantity, 64-bit) for every line
``plastic`` / ``not_plastic``
                 line totals split by whether the item name starts with
                 "plastic" (ASCII case ignored)
``reward``       lines with quantity above 200 (and, in the later variants,
                 not cheap: price at least 100)
``storage``      every line with its masked card, keyed by the Base64 of the
                 order number
``fraud``        lines from places whose upper-cased name starts with C,
                 keyed by that letter and ``****``, with the line total

All routes come from one scan with no shuffle besides the removal of
redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, TimestampType

from tillwave.functions.cards import mask_card
from tillwave.functions.keys import storage_key
from tillwave.functions.numbers import wide_product
from tillwave.operators.quarantine import Split, reasons_column, split_by_checks
from tillwave.operators.routing import Route, fan_out
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records, read_table

ROUTE_SCHEMA = [
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("out_key", StringType()),
    ("order_number", StringType()),
    ("order_location", StringType()),
    ("order_date_time", TimestampType()),
    ("item_name", StringType()),
    ("price", IntegerType()),
    ("quantity", IntegerType()),
    ("total_item_amount", LongType()),
    ("credit_card_number", StringType()),
]

LARGE_QUANTITY = 200
CHEAP_PRICE = 100
PLASTIC_PREFIX = "plastic"
FRAUD_INITIAL = "C"


def masked_orders(events: DataFrame, *, require_location: bool = False) -> Split:
    """Distinct order records with the card masked, and the quarantined rest."""
    checks = {"card_missing": F.col("credit_card_number").isNull()}
    if require_location:
        checks["location_missing"] = F.col("order_location").isNull()
    split = split_by_checks(distinct_records(events), checks)
    return Split(split.valid.withColumn("credit_card_number", mask_card("credit_card_number")),
                 split.rejected.withColumn("credit_card_number", mask_card("credit_card_number")))


def checked_orders(events: DataFrame, *, require_location: bool = False) -> DataFrame:
    """Distinct order records with the card masked and a ``reasons`` array
    (empty for usable records), for routing and quarantine in one pass."""
    checks = {"card_missing": F.col("credit_card_number").isNull()}
    if require_location:
        checks["location_missing"] = F.col("order_location").isNull()
    return (distinct_records(events).withColumn("reasons", reasons_column(checks))
            .withColumn("credit_card_number", mask_card("credit_card_number")))


def is_plastic(item: Column) -> Column:
    """Item name starts with "plastic", ASCII letters compared without case."""
    return F.coalesce(item.rlike(f"^(?i){PLASTIC_PREFIX}"), F.lit(False))


def is_large(quantity: Column) -> Column:
    return quantity > F.lit(LARGE_QUANTITY)


def is_not_cheap(price: Column) -> Column:
    return ~(price < F.lit(CHEAP_PRICE))


def is_fraud_suspect(location: Column) -> Column:
    return F.upper(location).startswith(FRAUD_INITIAL)


def fraud_key(location: Column) -> Column:
    return F.concat(F.substring(F.upper(location), 1, 1), F.lit("****"))


def _total() -> Column:
    return wide_product(F.col("price"), F.col("quantity"))


def _shared() -> dict[str, Column]:
    return {c: F.col(c) for c in ("msg_partition", "msg_offset", "order_number", "order_location",
                                  "order_date_time", "item_name")}


def pattern_route() -> Route:
    return Route("pattern", F.lit(True), {"out_key": F.col("order_number"), "total_item_amount": _total()})


def plastic_routes() -> list[Route]:
    values = {"out_key": F.col("order_number"), "total_item_amount": _total()}
    plastic = is_plastic(F.col("item_name"))
    return [Route("plastic", plastic, values), Route("not_plastic", ~plastic, values)]


def reward_route(key: Column, *, exclude_cheap: bool) -> Route:
    cond = is_large(F.col("quantity"))
    if exclude_cheap:
        cond = cond & is_not_cheap(F.col("price"))
    return Route("reward", cond, {"out_key": key, "price": F.col("price"), "quantity": F.col("quantity")})


def storage_route(key: Column) -> Route:
    """The full masked record: card, price and quantity (no line total)."""
    return Route("storage", F.lit(True),
                 {"out_key": key, "price": F.col("price"), "quantity": F.col("quantity"),
                  "credit_card_number": F.col("credit_card_number")})


def fraud_route() -> Route:
    loc = F.col("order_location")
    return Route("fraud", is_fraud_suspect(loc), {"out_key": fraud_key(loc), "total_item_amount": _total()})


def all_routes() -> list[Route]:
    """Plastic, not plastic, reward by location, storage and fraud."""
    return [*plastic_routes(), reward_route(F.col("order_location"), exclude_cheap=True),
            storage_route(storage_key("order_number")), fraud_route()]


def route_orders(masked: DataFrame, routes: list[Route], schema=ROUTE_SCHEMA,
                 shared: dict[str, Column] | None = None) -> DataFrame:
    return fan_out(masked, routes, _shared() if shared is None else shared, schema)


def three_outputs(events: DataFrame) -> DataFrame:
    """Pattern, large-quantity reward and storage outputs, all keyed by order number."""
    masked = masked_orders(events).valid
    return route_orders(masked, [pattern_route(),
                                 reward_route(F.col("order_number"), exclude_cheap=False),
                                 storage_route(F.col("order_number"))])


def plastic_split(events: DataFrame) -> DataFrame:
    """Plastic / not-plastic line totals, non-cheap rewards, Base64-keyed storage."""
    masked = masked_orders(events).valid
    return route_orders(masked, [*plastic_routes(),
                                 reward_route(F.col("order_number"), exclude_cheap=True),
                                 storage_route(storage_key("order_number"))])


def reward_by_location(events: DataFrame) -> DataFrame:
    """As :func:`plastic_split`, with rewards keyed by the order location."""
    masked = masked_orders(events).valid
    return route_orders(masked, [*plastic_routes(),
                                 reward_route(F.col("order_location"), exclude_cheap=True),
                                 storage_route(storage_key("order_number"))])


def full_routing(events: DataFrame) -> DataFrame:
    """All five outputs: plastic, not plastic, reward by location, storage, fraud."""
    masked = masked_orders(events, require_location=True).valid
    return route_orders(masked, all_routes())


FRAUD_REPORT_COLUMNS = ["msg_partition", "msg_offset", "order_number", "order_location",
                        "credit_card_number", "order_date_time", "item_name", "price", "quantity"]


def fraud_report(events: DataFrame) -> DataFrame:
    """Masked records from suspected places (upper-cased location starts with C)."""
    masked = masked_orders(events, require_location=True).valid
    return masked.where(is_fraud_suspect(F.col("order_location"))).select(*FRAUD_REPORT_COLUMNS)


MASKED_COLUMNS = ["msg_partition", "msg_offset", "msg_key", "order_location", "order_number",
                  "credit_card_number", "order_date_time", "item_name", "price", "quantity"]


def masked_stream(events: DataFrame) -> DataFrame:
    """Every order record with its card masked (null cards quarantined)."""
    return masked_orders(events).valid.select(*MASKED_COLUMNS)


def order_pattern(events: DataFrame) -> DataFrame:
    """Line totals per order record, computed in 64 bits so they never wrap."""
    return distinct_records(events).select(
        "msg_partition", "msg_offset", "item_name", _total().alias("total_item_amount"),
        "order_date_time", "order_location", "order_number")


# Jobs over a folder of topic tables.  Each writes every route to its own
# folder and the quarantined records (masked) in the same single pass over the
# order topic, then returns the routed rows as read back.

ROUTE_COLUMNS = ["route"] + [name for name, _ in ROUTE_SCHEMA]


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "order_events")


def quarantine_route() -> Route:
    return Route("quarantine", F.lit(True), {"out_key": F.col("order_number"),
                                             "price": F.col("price"), "quantity": F.col("quantity"),
                                             "credit_card_number": F.col("credit_card_number"),
                                             "reasons": F.col("reasons")})


def route_with_quarantine(checked: DataFrame, routes: list[Route]) -> DataFrame:
    """Business routes for usable records, the quarantine route for the rest."""
    usable = F.size("reasons") == F.lit(0)
    guarded = [Route(r.name, usable & r.when, r.values) for r in routes]
    q = quarantine_route()
    guarded.append(Route(q.name, ~usable, q.values))
    return fan_out(checked, guarded, _shared(), ROUTE_SCHEMA + [("reasons", ArrayType(StringType()))])


def _run_routes(spark: SparkSession, tables_dir: str, job: str, routes: list[Route], out_dir: str | None,
                *, require_location: bool = False, audit: str | None = None) -> DataFrame:
    out = Outputs(spark, job, out_dir)
    checked = checked_orders(_orders(spark, tables_dir), require_location=require_location)
    back = out.routes(route_with_quarantine(checked, routes))
    if audit:
        out.audit(back.where(F.col("route") == F.lit(audit)).drop("reasons"), audit)
    return back.where(F.col("route") != F.lit("quarantine")).select(*ROUTE_COLUMNS)


def commodity_three_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_routes(spark, tables_dir, "commodity_three_outputs",
                       [pattern_route(), reward_route(F.col("order_number"), exclude_cheap=False),
                        storage_route(F.col("order_number"))], out_dir)


def commodity_plastic_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_routes(spark, tables_dir, "commodity_plastic_split",
                       [*plastic_routes(), reward_route(F.col("order_number"), exclude_cheap=True),
                        storage_route(storage_key("order_number"))], out_dir)


def commodity_reward_by_location(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _run_routes(spark, tables_dir, "commodity_reward_by_location",
                       [*plastic_routes(), reward_route(F.col("order_location"), exclude_cheap=True),
                        storage_route(storage_key("order_number"))], out_dir)


def commodity_routing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All five outputs from one read; fraud rows also go to the labelled audit table."""
    return _run_routes(spark, tables_dir, "commodity_routing", all_routes(), out_dir,
                       require_location=True, audit="fraud")


def fraud_report_route() -> Route:
    loc = F.col("order_location")
    return Route("fraud_report", is_fraud_suspect(loc),
                 {"out_key": loc, "price": F.col("price"), "quantity": F.col("quantity"),
                  "credit_card_number": F.col("credit_card_number")})


def commodity_fraud_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The location-keyed routing outputs plus the suspected-fraud report, in one read."""
    routed = _run_routes(spark, tables_dir, "commodity_fraud_report",
                         [*plastic_routes(), reward_route(F.col("order_location"), exclude_cheap=True),
                          storage_route(storage_key("order_number")), fraud_report_route()], out_dir,
                         require_location=True, audit="fraud_report")
    return routed.where(F.col("route") == F.lit("fraud_report")).select(*FRAUD_REPORT_COLUMNS)


def mask_order_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Masked records to the labelled audit output, null cards to quarantine."""
    out = Outputs(spark, "mask_order_stream", out_dir)
    checked = checked_orders(_orders(spark, tables_dir))
    usable = F.size("reasons") == F.lit(0)
    routed = checked.withColumn("route", F.when(usable, F.lit("masked")).otherwise(F.lit("quarantine")))
    back = out.routes(routed.select("route", *MASKED_COLUMNS, "reasons"))
    masked = back.where(F.col("route") == F.lit("masked")).select(*MASKED_COLUMNS)
    out.audit(masked, "masked_orders")
    return masked


def order_pattern_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line totals published keyed by order number."""
    out = Outputs(spark, "order_pattern", out_dir)
    return out.table(order_pattern(_orders(spark, tables_dir)), "pattern")


# Reference SQL (DuckDB dialect) over the topic tables registered as views,
# stating what each routing job returns.  DuckDB's regexp_replace replaces
# only the first match, which is exactly the card mask.

_MASKED_SQL = """
WITH rec AS (
  SELECT * FROM order_events
  QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1
), m AS (
  SELECT *, regexp_replace(credit_card_number, '[0-9]{{12}}', '************') AS masked,
         CAST(price AS BIGINT) * quantity AS total,
         regexp_matches(item_name, '^[Pp][Ll][Aa][Ss][Tt][Ii][Cc]') AS plastic,
         to_base64(encode(order_number)) AS b64
  FROM rec WHERE credit_card_number IS NOT NULL {extra}
)
"""

_ROUTE_SELECT = """
SELECT '{route}' AS route, msg_partition, msg_offset, {key} AS out_key, order_number, order_location,
       order_date_time, item_name, {price} AS price, {quantity} AS quantity, {total} AS total_item_amount,
       {card} AS credit_card_number
FROM m WHERE {where}
"""


def _route_sql(route, key, where, *, price="NULL::INTEGER", quantity="NULL::INTEGER",
               total="NULL::BIGINT", card="NULL::VARCHAR"):
    return _ROUTE_SELECT.format(route=route, key=key, where=where, price=price, quantity=quantity,
                                total=total, card=card)


_PLASTIC = [
    _route_sql("plastic", "order_number", "coalesce(plastic, false)", total="total"),
    _route_sql("not_plastic", "order_number", "NOT coalesce(plastic, false)", total="total"),
]

THREE_OUTPUTS_SQL = _MASKED_SQL.format(extra="") + " UNION ALL ".join([
    _route_sql("pattern", "order_number", "true", total="total"),
    _route_sql("reward", "order_number", "quantity > 200", price="price", quantity="quantity"),
    _route_sql("storage", "order_number", "true", price="price", quantity="quantity", card="masked"),
])

PLASTIC_SPLIT_SQL = _MASKED_SQL.format(extra="") + " UNION ALL ".join(_PLASTIC + [
    _route_sql("reward", "order_number", "quantity > 200 AND NOT price < 100", price="price", quantity="quantity"),
    _route_sql("storage", "b64", "true", price="price", quantity="quantity", card="masked"),
])

REWARD_BY_LOCATION_SQL = _MASKED_SQL.format(extra="") + " UNION ALL ".join(_PLASTIC + [
    _route_sql("reward", "order_location", "quantity > 200 AND NOT price < 100", price="price", quantity="quantity"),
    _route_sql("storage", "b64", "true", price="price", quantity="quantity", card="masked"),
])

FULL_ROUTING_SQL = _MASKED_SQL.format(extra="AND order_location IS NOT NULL") + " UNION ALL ".join(_PLASTIC + [
    _route_sql("reward", "order_location", "quantity > 200 AND NOT price < 100", price="price", quantity="quantity"),
    _route_sql("storage", "b64", "true", price="price", quantity="quantity", card="masked"),
    _route_sql("fraud", "substr(upper(order_location), 1, 1) || '****'", "starts_with(upper(order_location), 'C')",
               total="total"),
])

FRAUD_REPORT_SQL = _MASKED_SQL.format(extra="AND order_location IS NOT NULL") + """
SELECT msg_partition, msg_offset, order_number, order_location, masked AS credit_card_number,
       order_date_time, item_name, price, quantity
FROM m WHERE starts_with(upper(order_location), 'C')
"""

MASKED_ORDERS_SQL = _MASKED_SQL.format(extra="") + """
SELECT msg_partition, msg_offset, msg_key, order_location, order_number, masked AS credit_card_number,
       order_date_time, item_name, price, quantity
FROM m
"""

LINE_TOTALS_SQL = """
SELECT msg_partition, msg_offset, item_name, CAST(price AS BIGINT) * quantity AS total_item_amount,
       order_date_time, order_location, order_number
FROM (SELECT DISTINCT * EXCLUDE (headers) FROM order_events)
"""
