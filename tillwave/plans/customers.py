"""Customer preferences (carts and wishlists) and the merged purchase stream.

Preferences cogroup two topics keyed by customer: for every item a customer
put in a cart or a wishlist, the time of its last-arriving event (even when
that time is earlier than a previous one).  The batch form reduces first to
one row per (customer, side, item) - a partially aggregated ``max_by`` - and
only then builds each customer's two maps, so the map step sees at most one
entry per distinct item, never the raw event history of a busy customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.timefmt import iso_seconds
from tillwave.operators.prefix import Fold, running_fold
from tillwave.operators.quarantine import nulls, rejected_records, split_by_checks
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import arrival_order, distinct_records, read_table, record_identity

CART_TOPIC = "customer-preference-shopping-cart"
WISHLIST_TOPIC = "customer-preference-wishlist"
MOBILE_TOPIC, WEB_TOPIC = "customer-purchase-mobile", "customer-purchase-web"

ITEM_KEYS = ["customer_id", "msg_topic", "item_name"]


def preference_events(events: DataFrame) -> DataFrame:
    """Cart and wishlist records with an item and a time; keyless records ignored."""
    checks = {"item_name_missing": F.col("item_name").isNull(),
              "event_date_time_missing": F.col("event_date_time").isNull()}
    valid = split_by_checks(events, checks).valid
    return valid.where(F.col("customer_id").isNotNull() & F.col("msg_topic").isin(CART_TOPIC, WISHLIST_TOPIC))


def last_items(events: DataFrame) -> DataFrame:
    """Per customer, side and item the time of the last-arriving event, with its ``position`` in the order of arrival."""
    at = F.struct(*arrival_order())
    return preference_events(events).groupBy(*ITEM_KEYS).agg(
        F.max_by("event_date_time", at).alias("event_date_time"), F.max(at).alias("position"))


def item_maps(items: DataFrame) -> DataFrame:
    """Per customer, ``shopping_cart_items`` and ``wishlist_items``: item to
    the ISO time of its last-arriving event; an empty map for a side with none."""
    entry = F.struct(F.col("item_name"), iso_seconds(F.col("event_date_time")))
    grouped = items.groupBy("customer_id").agg(
        F.collect_list(F.when(F.col("msg_topic") == F.lit(CART_TOPIC), entry)).alias("cart"),
        F.collect_list(F.when(F.col("msg_topic") == F.lit(WISHLIST_TOPIC), entry)).alias("wish"))
    return grouped.select(
        "customer_id",
        F.map_from_entries(F.array_sort(F.col("wish"))).alias("wishlist_items"),
        F.map_from_entries(F.array_sort(F.col("cart"))).alias("shopping_cart_items"))


def preferences(events: DataFrame) -> DataFrame:
    """The item maps of each customer from all events."""
    return item_maps(last_items(events))


def wish_conversion(events: DataFrame) -> DataFrame:
    """Per item: customers who wished for it, those who put it in their cart later, and the median time between.

    The median is read off running counts of the distinct times, so an item that
    most customers want is spread over its minutes of waiting.
    """
    recs, pair, at = preference_events(events), ["customer_id", "item_name"], F.col("event_date_time")
    wishes = recs.where(F.col("msg_topic") == WISHLIST_TOPIC).groupBy(*pair).agg(F.min(at).alias("wished"))
    carts = recs.where(F.col("msg_topic") == CART_TOPIC).select(*pair, at.alias("carted"))
    waited = F.unix_micros(F.min("carted")) - F.unix_micros(F.first("wished"))
    found = carts.join(wishes, pair).where(F.col("carted") >= F.col("wished")).groupBy(*pair).agg(waited.alias("waited"))
    times = found.groupBy("item_name", "waited").agg(F.count(F.lit(1)).alias("n"))
    placed = running_fold(times, ["item_name"], [F.col("waited")], F.floor(F.col("waited") / F.lit(60_000_000)),
                          [Fold("upto", "sum", F.col("n"))])
    totals = times.groupBy("item_name").agg(F.sum("n").alias("fulfilled"))
    # The middle two places, which are the same if the number is odd.
    middle = [F.floor((F.col("fulfilled") + more) / 2) for more in (1, 2)]
    hits = sum((F.when(place.between(F.col("upto") - F.col("n") + 1, F.col("upto")), 1).otherwise(0) for place in middle), F.lit(0))
    medians = (placed.join(totals, "item_name").groupBy("item_name", "fulfilled")
               .agg((F.sum(F.col("waited") * hits) / F.lit(2_000_000)).alias("median_seconds")))
    return (wishes.groupBy("item_name").agg(F.count(F.lit(1)).alias("wishes")).join(medians, "item_name", "left")
            .select("item_name", "wishes", F.coalesce("fulfilled", F.lit(0).cast("long")).alias("fulfilled"), "median_seconds"))


PURCHASE_COLUMNS = ["msg_topic", "msg_partition", "msg_offset", "msg_key", "purchase_number",
                    "purchase_amount", "browser", "mobile_app_version", "operating_system", "location"]


def merged_purchases(purchases: DataFrame, topics: tuple[str, ...] = (MOBILE_TOPIC, WEB_TOPIC)) -> DataFrame:
    """Records of the purchase topics as one stream, payloads untouched."""
    return distinct_records(purchases.where(F.col("msg_topic").isin(*topics))).select(*PURCHASE_COLUMNS)


# Jobs over a folder of topic tables.

def customer_preferences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both topics read as one keyed input; unusable records quarantined; the
    items upserted, and the maps of each customer published when they change.
    With the same ``out_dir``, a later run continues from what the earlier ones wrote."""
    use_utc(spark)
    out = Outputs(spark, "customer_preferences", out_dir)
    events = read_table(spark, tables_dir, "pref_events")
    checks = {"item_name_missing": F.col("item_name").isNull(),
              "event_date_time_missing": F.col("event_date_time").isNull()}
    out.quarantine(rejected_records(events, checks, record_identity(events)))
    customers = item_maps(out.upsert(last_items(events), "items", ITEM_KEYS))
    out.publish(customers.select("customer_id", F.to_json(F.struct("wishlist_items", "shopping_cart_items")).alias("value")),
                "preferences", ["customer_id"])
    return customers


def purchase_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both purchase topics in one read, written to one output topic."""
    use_utc(spark)
    out = Outputs(spark, "purchase_merge", out_dir)
    return out.table(merged_purchases(read_table(spark, tables_dir, "app_purchases")), "purchases")


def wishlist_conversion(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How wishes turn into carts; records without an item or a time are quarantined."""
    use_utc(spark)
    out = Outputs(spark, "wishlist_conversion", out_dir)
    events = read_table(spark, tables_dir, "pref_events")
    out.quarantine(rejected_records(events, nulls("item_name", "event_date_time"), record_identity(events)))
    return out.table(wish_conversion(events), "conversion")


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

PREFERENCES_SQL = f"""
WITH rec AS (
  SELECT * FROM pref_events
  WHERE item_name IS NOT NULL AND event_date_time IS NOT NULL AND customer_id IS NOT NULL
    AND msg_topic IN ('{CART_TOPIC}', '{WISHLIST_TOPIC}')
), last AS (
  SELECT customer_id, msg_topic, item_name,
         strftime(event_date_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS seen_at
  FROM rec
  QUALIFY row_number() OVER (PARTITION BY customer_id, msg_topic, item_name
                             ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT customer_id,
       map_from_entries(coalesce(list({{'k': item_name, 'v': seen_at}}) FILTER (WHERE msg_topic = '{WISHLIST_TOPIC}'),
                                 CAST([] AS STRUCT(k VARCHAR, v VARCHAR)[]))) AS wishlist_items,
       map_from_entries(coalesce(list({{'k': item_name, 'v': seen_at}}) FILTER (WHERE msg_topic = '{CART_TOPIC}'),
                                 CAST([] AS STRUCT(k VARCHAR, v VARCHAR)[]))) AS shopping_cart_items
FROM last GROUP BY customer_id
"""

MERGED_PURCHASES_SQL = f"""
SELECT DISTINCT {", ".join(PURCHASE_COLUMNS)} FROM app_purchases
WHERE msg_topic IN ('{MOBILE_TOPIC}', '{WEB_TOPIC}')
"""

WISH_CONVERSION_SQL = f"""
WITH rec AS (SELECT * FROM pref_events WHERE item_name IS NOT NULL AND event_date_time IS NOT NULL AND customer_id IS NOT NULL),
wish AS (SELECT customer_id, item_name, min(event_date_time) AS wished FROM rec WHERE msg_topic = '{WISHLIST_TOPIC}' GROUP BY ALL),
met AS (SELECT w.customer_id, w.item_name, wished, min(r.event_date_time) AS carted
  FROM wish w LEFT JOIN rec r ON r.customer_id = w.customer_id AND r.item_name = w.item_name
    AND r.msg_topic = '{CART_TOPIC}' AND r.event_date_time >= wished GROUP BY ALL)
SELECT item_name, count(*) AS wishes, count(carted) AS fulfilled, median(epoch_us(carted) - epoch_us(wished)) / 1000000 AS median_seconds
FROM met GROUP BY item_name
"""
