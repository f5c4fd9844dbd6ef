"""Splitting records into those a job can use and those it must set aside.

A record that lacks a field a job needs is not silently dropped: it goes to a
quarantine output with the reasons, so it can be inspected and replayed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Split(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def reasons_column(checks: dict[str, Column]) -> Column:
    """Sorted array of the reason codes whose condition holds (empty if none)."""
    flagged = [F.when(cond, F.lit(code)) for code, cond in checks.items()]
    return F.array_sort(F.filter(F.array(*flagged), lambda x: x.isNotNull()))


def split_by_checks(df: DataFrame, checks: dict[str, Column]) -> Split:
    """``checks`` maps a reason code to the condition that makes a record fail.

    ``valid`` holds records failing no check; ``rejected`` holds the others
    with a ``reasons`` array column.
    """
    if not checks:
        return Split(df, df.limit(0).withColumn("reasons", F.array().cast("array<string>")))
    fails = None
    for cond in checks.values():
        c = F.coalesce(cond, F.lit(False))
        fails = c if fails is None else (fails | c)
    valid = df.where(~fails)
    rejected = df.where(fails).withColumn("reasons", reasons_column(checks))
    return Split(valid, rejected)


def nulls(*cols: str, suffix: str = "_missing") -> dict[str, Column]:
    """A check per column that fails on null, coded ``<col>_missing``."""
    return {f"{c}{suffix}": F.col(c).isNull() for c in cols}


def rejected_records(df: DataFrame, checks: dict[str, Column], identity: list[str] | None = None) -> DataFrame:
    """The records failing any check, once each, with their ``reasons``.

    The checks are applied before redelivered copies are removed: a copy is
    identical to its record, so it fails exactly when the record does.  The
    filter then reaches the Parquet scan and only failing rows are shuffled,
    instead of the whole table.
    """
    fails = None
    for cond in checks.values():
        c = F.coalesce(cond, F.lit(False))
        fails = c if fails is None else (fails | c)
    failing = df.where(fails)
    if identity:
        failing = failing.dropDuplicates(identity)
    return failing.withColumn("reasons", reasons_column(checks))
