"""Drawing the documents that look most like a target collection.

Each word, or run of words, falls into a hashed bucket.  How much more often
the target collection hits a bucket than all documents do is the bucket's gain;
the mean gain of a document's features is its weight.  Random noise of a Gumbel
distribution is added to the weights, so that taking the highest sums draws
without replacement in proportion to the exponential of the weights.

Only the counts of the buckets, whose number is fixed, leave the tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents, written

BUCKETS = 10_000
MOST_WORDS = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
TEXTS_AT_ONCE = 500
#: Lower-cases A-Z and blanks all other ASCII characters but a-z and 0-9; bytes of other characters stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def features(text: bytes, most_words: int = MOST_WORDS) -> tuple[int, list[int]]:
    """The number of words, and the CRC-32 of every run of 1 to ``most_words`` of them, joined by one space.

    The checksum of a run is carried on from that of the run without its last word.
    """
    words = text.translate(LETTERS).split()
    runs = list(map(crc32, words))
    found = list(runs)
    for size in range(2, most_words + 1):
        runs = list(map(crc32, words[size - 1:], map(crc32, repeat(b" "), runs)))
        found += runs
    return len(words), found


def bucket_counts(docs: DataFrame, most_words: int = MOST_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            counts = Counter()
            for text in batch["text"].to_pylist():
                counts.update(features(text, most_words)[1])
            at = np.fromiter(counts.keys(), np.int64, len(counts)) % buckets
            np.add.at(total, at, np.fromiter(counts.values(), np.int64, len(counts)))
        hit = np.flatnonzero(total)
        yield pa.record_batch([pa.array(hit), pa.array(total[hit])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counted = _texts(docs).select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id" if "doc_id" in docs.columns else F.lit(None).alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target hits each bucket, rounded down."""
    ratio = ((target + 1.0) * float(source.sum() + len(source))) / ((source + 1.0) * float(target.sum() + len(target)))
    return np.array([math.floor(1000 * math.log(value)) for value in ratio], np.int64)


def noise(doc_id, seed: int = SEED) -> int:
    """Gumbel noise of a document, the same in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def importance(docs: DataFrame, gain: np.ndarray, most_words: int = MOST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight with noise) of each document."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    words, found = features(text, most_words)
                    weight = int(gain[np.array(found, np.int64) % len(gain)].sum()) // len(found) if found else 0
                    rows.append((words, len(found), weight, weight + noise(doc_id, seed)))
                yield pa.record_batch([part["doc_id"], *(pa.array(column, pa.int64()) for column in zip(*rows))],
                                      ["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def draw(scored: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, ... for the highest scores of texts of ``least_words`` or more, ``percent`` of them.

    Ties go to the smaller ``doc_id``.  Rows are sorted by range over all
    tasks, and each range counts on from the rows before it.
    """
    ordered = written(scored.filter(F.col("n_words") >= least_words).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
                      .withColumn("place", F.monotonically_increasing_id()), "by-score")
    part = F.shiftright("place", 33)
    sizes = dict(ordered.groupBy(part).count().collect())  # one row for each task of the sort
    before, total = {}, 0
    for of in sorted(sizes):
        before[of], total = total, total + sizes[of]
    starts = scored.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = ordered.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        "rank", F.when(rank <= percent * total // 100, rank))
    others = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*scored.columns, "rank").unionByName(others)


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, most_words: int = MOST_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """The weight of every document towards the texts of ``target``, and the rank of those drawn.

    A null text has no words and weight 0.  Rows without an id are scored, and drawn last among ties.
    """
    gain = gains(bucket_counts(docs, most_words, buckets), bucket_counts(target, most_words, buckets))
    return draw(written(importance(docs, gain, most_words, seed), "importance"), percent)


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents drawn by likeness to the ``benchmark`` texts, with the weights of the others."""
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return resample(documents(spark, tables_dir), target).select("doc_id", "n_features", "weight", "score", "rank")
