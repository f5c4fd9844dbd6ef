"""Record-level reports across all topic tables: redelivered copies, event times and records that lack a field.

Brokers redeliver records, so the same (topic, partition, offset) can appear
in several rows.  The report is one aggregation per identity over all tables
at once: the number of rows, and the least and greatest SHA-256 digest of
the rows' full JSON rendering.  Copies are identical exactly when the two
digests agree (a SHA-256 collision between different rows is not a practical
concern), so only the identity and a 64-character digest per row cross the
shuffle - never the rows themselves - and no join is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.functions.cards import mask_card
from tillwave.functions.jsontext import is_object_text
from tillwave.operators.quarantine import split_by_checks
from tillwave.session import use_utc
from tillwave.sinks.outputs import Outputs
from tillwave.sources.topics import distinct_records, read_table, record_identity

TOPIC_TABLES = ("order_events", "promo_records", "feedback_posts", "stock_moves", "web_orders",
                "web_payments", "member_log", "design_votes", "pref_events", "flash_votes",
                "app_purchases")

# Table and payload field carrying each timed topic's event time.
EVENT_TIME_FIELDS = {"stock_moves": "transaction_time", "web_orders": "order_date_time",
                     "web_payments": "payment_date_time", "design_votes": "vote_date_time"}

#: Times in a record's digest keep their microseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

#: The fields without which the jobs set a record aside.
REQUIRED_FIELDS = {"order_events": ("credit_card_number", "order_location"), "promo_records": ("value",),
                   "feedback_posts": ("feedback", "location"), "stock_moves": ("type", "transaction_time"),
                   "web_orders": ("order_date_time",), "web_payments": ("payment_date_time",), "member_log": ("level",),
                   "design_votes": ("vote_date_time",), "pref_events": ("item_name", "event_date_time")}

IDENTITY = ["source", "msg_topic", "msg_partition", "msg_offset"]


def _with_identity(df: DataFrame, source: str) -> DataFrame:
    topic = F.col("msg_topic") if "msg_topic" in df.columns else F.lit(None).cast("string")
    return df.select(F.lit(source).alias("source"), topic.alias("msg_topic"), "msg_partition", "msg_offset",
                     F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), EXACT_TIMES), 256).alias("_digest"))


def _report(rows: DataFrame) -> DataFrame:
    counted = rows.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("copies"),
                                          F.min("_digest").alias("_lo"), F.max("_digest").alias("_hi"))
    return counted.where(F.col("copies") > 1).select(*IDENTITY, "copies",
                                                     (F.col("_lo") == F.col("_hi")).alias("identical"))


def redeliveries(table: DataFrame, source: str) -> DataFrame:
    """Identities of one table occurring in more than one row, with the number
    of copies and whether the copies are identical in every column."""
    return _report(_with_identity(table, source))


def redelivery_report_over(tables: dict[str, DataFrame]) -> DataFrame:
    """Redelivered records of every table, in one aggregation over all of them."""
    return _report(reduce(DataFrame.unionByName, [_with_identity(df, name) for name, df in tables.items()]))


def event_times(tables: dict[str, DataFrame]) -> DataFrame:
    """Each record's event time from its payload, cut to whole seconds.

    Records whose payload time is null are quarantined; the record time is
    used only when the whole value is absent, which these tables never show
    as a row with the payload time present.
    """
    parts = []
    for source, df in tables.items():
        field = EVENT_TIME_FIELDS[source]
        topic = F.col("msg_topic") if "msg_topic" in df.columns else F.lit(None).cast("string")
        rows = df.select(F.lit(source).alias("source"), topic.alias("msg_topic"), "msg_partition",
                         "msg_offset", F.date_trunc("second", F.col(field)).alias("event_time"))
        parts.append(split_by_checks(rows, {"event_time_missing": F.col("event_time").isNull()}).valid)
    return reduce(DataFrame.unionByName, parts).dropDuplicates(IDENTITY)


def _fails(source: str, field: str) -> Column:
    return ~is_object_text(F.col(field)) if source == "promo_records" else F.col(field).isNull()


def _concerned(table: DataFrame, source: str) -> DataFrame:
    """The records that must have the required fields: a level is asked of premium users only, and not of deletions."""
    return table.where("msg_topic = 'premium-user' AND NOT tombstone") if source == "member_log" else table


def field_quality(table: DataFrame, source: str) -> DataFrame:
    """By day and required field, the records and those that fail.  Only flags are shuffled, never whole records."""
    fields = REQUIRED_FIELDS[source]
    flags = _concerned(table, source).select(
        *record_identity(table), F.to_date("msg_time").alias("day"), *[_fails(source, f).alias(f"fails_{f}") for f in fields])
    checked = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"fails_{f}").alias("fails")) for f in fields])
    return (distinct_records(flags).select(F.lit(source).alias("source"), "day", F.inline(checked))
            .groupBy("source", "day", "field").agg(F.count(F.lit(1)).alias("records"), F.count_if("fails").alias("failed")))


def failing_records(table: DataFrame, source: str) -> DataFrame:
    """Each failing record once, whole, with its ``failed_fields``; card numbers are masked."""
    failed = F.array_compact(F.array(*[F.when(_fails(source, f), F.lit(f)) for f in REQUIRED_FIELDS[source]]))
    found = distinct_records(_concerned(table, source).withColumn("failed_fields", failed).where(F.size("failed_fields") > 0))
    return found.withColumn("credit_card_number", mask_card("credit_card_number")) if "credit_card_number" in table.columns else found


# Jobs over a folder of topic tables.

def quarantine_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many records of each topic lack a field, by day; those records go to the quarantine of their topic."""
    use_utc(spark)
    out = Outputs(spark, "quarantine_report", out_dir)
    tables = {t: read_table(spark, tables_dir, t) for t in REQUIRED_FIELDS}
    for source, table in tables.items():
        out.quarantine(failing_records(table, source), f"quarantine/{source}")
    return out.table(reduce(DataFrame.unionByName, [field_quality(df, t) for t, df in tables.items()]), "report")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return redelivery_report_over({t: read_table(spark, tables_dir, t) for t in TOPIC_TABLES})


def event_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Event times of the timed topics; records without one go to quarantine."""
    use_utc(spark)
    out = Outputs(spark, "event_time", out_dir)
    tables = {t: read_table(spark, tables_dir, t) for t in EVENT_TIME_FIELDS}
    missing = [df.where(F.col(EVENT_TIME_FIELDS[t]).isNull()).select(
        F.lit(t).alias("source"), (F.col("msg_topic") if "msg_topic" in df.columns else F.lit(None).cast("string")).alias("msg_topic"),
        "msg_partition", "msg_offset", "msg_time") for t, df in tables.items()]
    out.quarantine(reduce(DataFrame.unionByName, missing).dropDuplicates(IDENTITY).withColumn(
        "reasons", F.array(F.lit("event_time_missing"))))
    return event_times(tables)


# Reference SQL (DuckDB dialect) over the topic tables registered as views.

def topic_sql(table: str) -> str:
    return "msg_topic" if table in ("member_log", "design_votes", "pref_events", "app_purchases") \
        else "NULL::VARCHAR"


REDELIVERIES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS source, {topic_sql(t)} AS msg_topic, msg_partition, msg_offset, count(*) AS copies,
       count(DISTINCT r) = 1 AS identical
FROM {t} r GROUP BY ALL HAVING count(*) > 1
""" for t in TOPIC_TABLES)

EVENT_TIMES_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT '{t}' AS source, {topic_sql(t)} AS msg_topic, msg_partition, msg_offset,
       date_trunc('second', {f}) AS event_time
FROM {t} WHERE {f} IS NOT NULL
""" for t, f in EVENT_TIME_FIELDS.items())


def _quality_sql(table: str, field: str) -> str:
    fails = f"{field} IS NULL"
    if table == "promo_records":
        fails = "value IS NULL OR NOT json_valid(value) OR json_type(CASE WHEN json_valid(value) THEN value END) <> 'OBJECT'"
    concerned = "msg_topic = 'premium-user' AND NOT tombstone" if table == "member_log" else "true"
    return f"""
SELECT '{table}' AS source, CAST(msg_time AS DATE) AS day, '{field}' AS field, count(*) AS records, count(*) FILTER ({fails}) AS failed
FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {topic_sql(table)}, msg_partition, msg_offset) = 1)
WHERE {concerned} GROUP BY ALL"""


FIELD_QUALITY_SQL = " UNION ALL ".join(_quality_sql(t, f) for t, fields in REQUIRED_FIELDS.items() for f in fields)
