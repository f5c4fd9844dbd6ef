"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def round_tenth_half_up(x: Column) -> Column:
    """Round to one decimal with halves up: ``floor(10 * x + 0.5) / 10`` in doubles.

    Spark's ``round`` rounds half away from zero and Python's rounds half to
    even; ratings use the half-up rule (4.25 gives 4.3, -1.25 gives -1.2).
    """
    return F.floor(x.cast("double") * F.lit(10.0) + F.lit(0.5)).cast("double") / F.lit(10.0)


def wide_product(a: Column, b: Column) -> Column:
    """``a * b`` as a 64-bit integer, so 32-bit inputs never wrap."""
    return a.cast("long") * b.cast("long")
