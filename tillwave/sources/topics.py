"""Topic tables: one Parquet table per topic (or per group of topics).

Every topic table carries the consumer envelope ``msg_offset``,
``msg_partition``, ``msg_time`` and ``msg_key`` (and ``msg_topic`` when one
table holds several topics) in front of the decoded payload columns.

A record is identified by (topic, partition, offset).  Brokers redeliver: the
same record can appear more than once as identical rows.  Jobs that count or
sum remove the copies first with :func:`distinct_records`, which is a shuffle
on the record identity - an evenly spread key, whatever the skew of the
business keys.  Jobs that only keep the latest value per key do not need it,
because identical copies cannot change a latest value.

Arrival order inside a topic partition is the offset; across topics and
partitions it is (record time, topic, partition, offset).  DataFrames have no
order of their own, so every order-sensitive operator takes these columns
explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the topic table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def record_identity(df: DataFrame) -> list[str]:
    """Columns that identify a record: topic (if present), partition, offset."""
    cols = ["msg_partition", "msg_offset"]
    return (["msg_topic"] + cols) if "msg_topic" in df.columns else cols


def distinct_records(df: DataFrame, *gathered: str) -> DataFrame:
    """Keep one row per record, dropping redelivered copies.

    If rows are already partitioned by columns in which copies agree, these are
    given as ``gathered``, and no shuffle is needed.
    """
    if not gathered:
        return df.dropDuplicates(record_identity(df))
    # Unlike dropDuplicates, a grouping keeps the order of its columns: a writer of folders need not sort the rows again.
    keys = list(dict.fromkeys([*gathered, *record_identity(df)]))
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in df.columns if c not in keys]).select(*df.columns)


def arrival_order(*between: Column | str) -> list[Column]:
    """Arrival order: record time, then any tie-breakers, then partition, offset."""
    return [F.col("msg_time"), *[F.col(c) if isinstance(c, str) else c for c in between],
            F.col("msg_partition"), F.col("msg_offset")]
