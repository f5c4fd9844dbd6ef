"""Building small topic tables and checking jobs against reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

ENVELOPE = "msg_offset bigint, msg_partition int, msg_time timestamp, msg_key string"
TOPIC_ENVELOPE = "msg_offset bigint, msg_topic string, msg_partition int, msg_time timestamp, msg_key string"
HEADERS = "headers array<struct<key:string,value:binary>>"

SCHEMAS = {
    "order_events": f"{ENVELOPE}, {HEADERS}, order_location string, order_number string, "
                    "credit_card_number string, order_date_time timestamp, item_name string, price int, quantity int",
    "order_requests": "request_id bigint, received_at timestamp, order_location string, credit_card_number string, "
                      "items array<struct<item_name:string,price:int,quantity:int>>",
    "promo_records": f"{ENVELOPE}, {HEADERS}, value string",
    "feedback_posts": f"{ENVELOPE}, feedback string, feedback_date_time timestamp, location string, rating int",
    "stock_moves": f"{ENVELOPE}, item string, location string, quantity bigint, type string, "
                   "transaction_time timestamp",
    "web_orders": f"{ENVELOPE}, online_order_number string, order_date_time timestamp, total_amount int, "
                  "username string",
    "web_payments": f"{ENVELOPE}, online_order_number string, payment_date_time timestamp, "
                    "payment_method string, payment_number string",
    "member_log": f"{TOPIC_ENVELOPE}, tombstone boolean, username string, level string, duration string, "
                  "item string, purchase_number string, subscription_number string",
    "design_votes": f"{TOPIC_ENVELOPE}, username string, color string, layout string, vote_date_time timestamp",
    "pref_events": f"{TOPIC_ENVELOPE}, customer_id string, item_name string, cart_amount int, "
                   "event_date_time timestamp",
    "flash_votes": f"{ENVELOPE}, customer_id string, item_name string",
    "app_purchases": f"{TOPIC_ENVELOPE}, purchase_number string, purchase_amount int, browser string, "
                     "mobile_app_version string, operating_system string, "
                     "location struct<latitude:double,longitude:double>",
}


def ts(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A topic table from dicts; missing fields are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    """Run reference SQL in DuckDB over the ``<name>.parquet`` tables of ``folder``."""
    import glob
    import os

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_files(path)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def _files(path: str) -> str:
    import os

    return f"{path}/*.parquet" if os.path.isdir(path) else path


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, f"only in job: {list((got - expected))[:5]}; only in SQL: {list((expected - got))[:5]}"
