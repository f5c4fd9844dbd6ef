"""Exact duplicates by two passes over a counting Bloom filter.

The first pass counts the filter slots that the content hashes fall on; a slot
hit twice may belong to a repeated text.  The second pass tests each row: one
with a slot that was hit only once is certainly unique and goes straight
through.  Only the others are shuffled and grouped by their full digest, so a
false alarm of the filter costs a little work and never changes a result.

The filter grows with the rows up to a fixed size.  Beyond it more rows take
the exact way; none is decided by the filter alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents, written

HASHES = 3
SLOTS_PER_ROW = 16
BITMAP_SLOTS = 32768  # slots in one value of bitmap_construct_agg
MOST_SLOTS = 1 << 29  # 64 MB of filter


def digest(text: str):
    """SHA-256 of the unchanged text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def mark_copies(rows: DataFrame, content: str, order: str) -> DataFrame:
    """For each row, the row that stays of those with equal content.

    Of equal rows the one with the largest ``order`` stays; nulls count as
    smallest, and of rows that tie one stays.  Returns one row per input row:
    ``row`` (a struct of all input columns, so that no name can clash),
    ``keep_id`` (``order`` of the row that stays), ``group_size``, ``kept``.
    """
    slots = BITMAP_SLOTS
    while slots < min(MOST_SLOTS, SLOTS_PER_ROW * rows.count()):
        slots *= 2
    packed = rows.select(F.struct("*").alias("row"), F.coalesce(F.col(content), F.lit("")).alias("content"),
                         F.col(order).alias("order"))
    own_slots = [F.pmod(F.xxhash64("content", F.lit(i)), F.lit(slots)) for i in range(HASHES)]
    repeated = _repeated_slots(packed, own_slots, slots)

    @F.pandas_udf("boolean")
    def perhaps_repeated(*at: pd.Series) -> pd.Series:
        hit = [repeated.value[s.to_numpy() >> 3] >> (s.to_numpy() & 7) & 1 for s in at]
        return pd.Series(np.logical_and.reduce(hit))

    tested = packed.withColumn("perhaps", perhaps_repeated(*own_slots))
    unique = tested.filter(~F.col("perhaps")).select(
        "row", F.col("order").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    suspects = written(tested.filter("perhaps").drop("perhaps")
                       .withColumn("place", F.monotonically_increasing_id()), "suspects")
    # Written, so that the join deals out both sides anew and can split a text that fills many rows.
    groups = written(suspects.groupBy("content").agg(F.max(F.struct("order", "place")).alias("last"),
                                                     F.count("*").alias("group_size")), "groups")
    return unique.unionByName(suspects.join(groups, "content").select(
        "row", F.col("last.order").alias("keep_id"), "group_size",
        (F.col("last.place") == F.col("place")).alias("kept")))


def _repeated_slots(packed: DataFrame, own_slots: list, slots: int):
    """A broadcast bit array of the slots hit more than once."""
    hit = (packed.select(F.explode(F.array(*own_slots)).alias("slot"))
           .groupBy("slot").count().filter("count > 1").select((F.col("slot") + 1).alias("nth")))
    bitmaps = hit.groupBy(F.bitmap_bucket_number("nth").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("nth")).alias("bits"))
    bits = np.zeros(slots // 8, dtype=np.uint8)
    for bucket, part in bitmaps.toLocalIterator():
        start = (bucket - 1) * BITMAP_SLOTS // 8
        bits[start:start + len(part)] = np.frombuffer(part, dtype=np.uint8)
    return packed.sparkSession.sparkContext.broadcast(bits)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays (the largest doc_id)."""
    rows = documents(spark, tables_dir).select("doc_id", digest("text").alias("text_sha256"))
    return mark_copies(rows, "text_sha256", "doc_id").select(
        "row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the columns unchanged."""
    names = docs.columns
    hashed = docs.select(F.struct("*").alias("document"), "doc_id", digest("text").alias("digest"))
    return mark_copies(hashed, "digest", "doc_id").filter("kept").select(
        *[F.col("row.document").getField(name).alias(name) for name in names])
