"""Kafka envelopes as topic tables.

Spark's Kafka source yields ``key``, ``value`` (binary), ``topic``,
``partition``, ``offset``, ``timestamp`` and, with ``includeHeaders``,
``headers``.  :func:`decode_envelope` turns such rows into the topic-table
layout the jobs read (``msg_*`` columns plus payload columns decoded from the
JSON value with a declared schema), so a job can run on a live topic or on
its Parquet archive alike.  The Kafka connector jar is not bundled; the
decoding itself is plain DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss", "mode": "PERMISSIVE"}


def read_topics(spark: SparkSession, servers: str, topics: list[str], *, stream: bool = True,
                starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one or more topics in a single read (one stream for all)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .option("includeHeaders", "true")
            .load())


def decode_envelope(raw: DataFrame, payload: StructType) -> DataFrame:
    """Envelope plus typed payload columns, from Kafka source rows.

    ``payload`` uses the JSON field names; columns come out under the same
    names.  A null value (a deletion) gives null payload columns and
    ``tombstone = true``.
    """
    value = F.col("value").cast("string")
    decoded = F.from_json(value, payload, JSON_OPTIONS)
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("topic").alias("msg_topic"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("headers"),
        F.col("value").isNull().alias("tombstone"),
        decoded.alias("payload"),
    ).select("*", "payload.*").drop("payload")
