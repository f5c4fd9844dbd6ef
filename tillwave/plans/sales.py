"""Reports over order lines: daily sales with subtotals, orders checked against the stock known by then, items bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwave.operators.prefix import Fold, running_fold, time_bucket
from tillwave.operators.quarantine import nulls, rejected_records
from tillwave.plans.inventory import BUCKET_SECONDS, signed_quantity
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records, read_table, record_identity

LEVELS = {0b111: "all", 0b011: "day", 0b001: "location", 0b000: "route"}
GROUPS = ["order_date", "order_location", "route"]
LINES_PER_TASK = 250_000


def sales(orders: DataFrame) -> DataFrame:
    """Lines, orders and amount by day, location and kind of goods, with the subtotals of each level.

    An order number that occurs in several groups counts in each, so ``orders``
    of a level need not add up to those of the level above.  The first of an
    order's groups within a day or location stands for the order there, so that
    all levels are counted in one pass, without a copy of each line per level.
    """
    plastic = F.coalesce(F.lower(F.substring("item_name", 1, 7)) == F.lit("plastic"), F.lit(False))
    identity, tasks = record_identity(orders), orders.count() // LINES_PER_TASK + 1
    lines = orders.select(
        *identity, F.to_date("order_date_time").alias("order_date"), "order_location",
        F.when(plastic, F.lit("plastic")).otherwise(F.lit("not_plastic")).alias("route"),
        "order_number", (F.col("price").cast("long") * F.col("quantity")).cast("decimal(28,0)").alias("amount"))
    # Dealt out first: a task that drops the copies in its part of the files would sort all of that part.
    by_order = (distinct_records(lines.repartition(tasks, *identity)).groupBy("order_number", *GROUPS)
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
                .repartition(tasks, "order_number"))

    def first_within(*groups: str) -> Column:
        return F.row_number().over(Window.partitionBy("order_number", *groups).orderBy(*GROUPS[len(groups):])) == 1

    numbered = F.col("order_number").isNotNull()
    firsts = {"orders_all": first_within(), "orders_day": first_within(*GROUPS[:1]),
              "orders_location": first_within(*GROUPS[:2]), "orders_route": F.lit(True)}
    totals = (by_order.select("*", *[(numbered & first).cast("long").alias(name) for name, first in firsts.items()])
              .groupBy(*GROUPS).agg(*[F.sum(c).alias(c) for c in ("lines", "amount", *firsts)]))

    def at_level(values: dict[int, Column]) -> Column:
        return F.element_at(F.create_map(*[x for part, value in values.items() for x in (F.lit(part), value)]), F.grouping_id().cast("int"))

    return (totals.rollup(*GROUPS)
            .agg(at_level({part: F.lit(level) for part, level in LEVELS.items()}).alias("level"), F.sum("lines").alias("lines"),
                 at_level({part: F.sum(f"orders_{level}") for part, level in LEVELS.items()}).alias("orders"), F.sum("amount").alias("amount"))
            .select("level", "order_date", "order_location", "route", "lines", "orders", "amount"))


def stock_at_order(orders: DataFrame, moves: DataFrame, *, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each order line with the net stock of its item when it arrived, null if nothing had moved yet.

    Moves and orders of an item form one sequence in time, in which moves come
    first at the same moment.  The stock is the running sum of the moves, so no
    order is paired with single moves, and a busy item is spread over its minutes.
    """
    columns = ["msg_partition", "msg_offset", "order_number", "item_name", "quantity"]
    lines = distinct_records(orders).select(*columns, "msg_time", F.lit(1).alias("_order"), F.lit(None).cast("long").alias("_change"))
    changes = distinct_records(moves).where("type IS NOT NULL AND item IS NOT NULL").select(
        "msg_partition", "msg_offset", F.lit(None).cast("string").alias("order_number"), F.col("item").alias("item_name"),
        F.lit(None).cast("int").alias("quantity"), "msg_time", F.lit(0).alias("_order"),
        signed_quantity(F.col("type"), F.col("quantity")).cast("long").alias("_change"))
    order = [F.col(c) for c in ("msg_time", "_order", "msg_partition", "msg_offset")]
    known = running_fold(lines.where(F.col("item_name").isNotNull()).unionByName(changes), ["item_name"], order,
                         time_bucket(F.col("msg_time"), bucket_seconds), [Fold("stock", "sum", F.col("_change"))])
    unnamed = lines.where(F.col("item_name").isNull()).withColumn("stock", F.lit(None).cast("long"))
    return (known.where(F.col("_order") == 1).unionByName(unnamed)
            .select(*columns, "stock", (F.col("quantity") > F.col("stock")).alias("short")))


def basket_lines(orders: DataFrame) -> DataFrame:
    """Each item of each order once; copies of a record change nothing."""
    return orders.where("item_name IS NOT NULL").select("order_number", F.col("item_name").alias("item")).distinct()


def together(baskets: DataFrame, n_orders: int) -> DataFrame:
    """Every pair of items that share an order, with the orders of both and of each, and how far that exceeds chance.

    Orders that hold the same items are counted first and paired once, so the
    usual baskets cost as much as one order each.  An order's list has each item
    once, and is far shorter than the pairs that it must give.
    """
    alike = (baskets.groupBy("order_number").agg(F.array_sort(F.collect_set("item")).alias("items"))
             .groupBy("items").agg(F.count(F.lit(1)).alias("orders")))
    first = alike.select("items", "orders", F.posexplode("items").alias("at", "item_a"))
    pairs = (first.select("orders", "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.sum("orders").alias("orders_together")))
    single = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    lift = F.col("orders_together").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# Jobs over a folder of topic tables.

def items_bought_together(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of items that customers order together, written as a table."""
    use_utc(spark)
    out = Outputs(spark, "items_bought_together", out_dir)
    baskets = out.table(basket_lines(read_table(spark, tables_dir, "order_events")), "basket_lines")
    return out.table(together(baskets, baskets.select("order_number").distinct().count()), "pairs")


def sales_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily sales report, written as a table."""
    use_utc(spark)
    return Outputs(spark, "sales_report", out_dir).table(sales(read_table(spark, tables_dir, "order_events")), "sales")


def order_stock_check(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines that asked for more than there was; stock moves without a type are quarantined."""
    use_utc(spark)
    out = Outputs(spark, "order_stock_check", out_dir)
    moves = read_table(spark, tables_dir, "stock_moves")
    out.quarantine(rejected_records(moves, nulls("type"), record_identity(moves)))
    return out.table(stock_at_order(read_table(spark, tables_dir, "order_events"), moves), "checked_lines")


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

SALES_SQL = """
WITH line AS (SELECT *, CAST(order_date_time AS DATE) AS order_date,
    CASE WHEN item_name ILIKE 'plastic%' THEN 'plastic' ELSE 'not_plastic' END AS route
  FROM order_events QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1)
SELECT CASE grouping(order_date, order_location, route) WHEN 7 THEN 'all' WHEN 3 THEN 'day' WHEN 1 THEN 'location' ELSE 'route' END AS level,
  order_date, order_location, route, count(*) AS lines, count(DISTINCT order_number) AS orders,
  CAST(sum(CAST(price AS BIGINT) * quantity) AS DECIMAL(38, 0)) AS amount
FROM line GROUP BY ROLLUP (order_date, order_location, route)
"""

BOUGHT_TOGETHER_SQL = """
WITH line AS (SELECT DISTINCT order_number, item_name AS item FROM order_events WHERE item_name IS NOT NULL),
single AS (SELECT item, count(*) AS orders FROM line GROUP BY item),
pair AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together
  FROM line a JOIN line b ON a.order_number = b.order_number AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together * (SELECT count(DISTINCT order_number) FROM line) / (a.orders * b.orders) AS lift
FROM pair JOIN single a ON a.item = item_a JOIN single b ON b.item = item_b
"""

STOCK_AT_ORDER_SQL = """
WITH line AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1),
move AS (SELECT * FROM stock_moves WHERE type IS NOT NULL QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset) = 1),
net AS (SELECT item, msg_time, sum(sum(CASE WHEN upper(type) = 'ADD' THEN quantity ELSE -quantity END)) OVER (
    PARTITION BY item ORDER BY msg_time) AS stock FROM move WHERE item IS NOT NULL GROUP BY item, msg_time)
SELECT l.msg_partition, l.msg_offset, l.order_number, l.item_name, l.quantity, CAST(n.stock AS BIGINT) AS stock, l.quantity > n.stock AS short
FROM line l ASOF LEFT JOIN net n ON l.item_name = n.item AND l.msg_time >= n.msg_time
"""
