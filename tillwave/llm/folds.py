"""Splitting labelled documents into those that train a model and those held out."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_OF_EACH = 100


def held_out(folds: int, fold: int, doc_id: str = "doc_id") -> Column:
    """Whether the CRC-32 of the id as text falls in ``fold``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` of the rows at most, chosen by the hash of their key, the same at every run."""
    share = most / max(rows.count(), most)
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 32)) < int(share * (1 << 32)))


def most_of_each(counts: Iterable[int], most: int) -> float:
    """How many rows each kind may have so that all together have ``most``, where kinds with fewer leave the rest to others."""
    counts = sorted(counts)
    for i, n in enumerate(counts):
        each = most / (len(counts) - i)
        if n > each:
            return max(each, LEAST_OF_EACH)
        most -= n
    return max(counts, default=0)


def bounded_sample_by(rows: DataFrame, kind: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` of the rows, chosen by the hash of their key, in which rare kinds keep all their rows.

    Any kind keeps ``LEAST_OF_EACH`` rows or all, also where that makes more than ``most``.
    """
    counts = {row[kind]: row["count"] for row in rows.groupBy(kind).count().collect()}
    each = most_of_each(counts.values(), most)
    limits = [(name, int(min(1, each / n) * (1 << 32))) for name, n in counts.items()]
    limits = rows.sparkSession.createDataFrame(limits, f"`{kind}` {rows.schema[kind].dataType.simpleString()}, _limit long")
    return (rows.join(F.broadcast(limits), kind).filter(F.pmod(F.xxhash64(key), F.lit(1 << 32)) < F.col("_limit"))
            .select(*[F.col(f"`{name}`") for name in rows.columns]))
