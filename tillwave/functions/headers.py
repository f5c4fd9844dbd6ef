"""Record headers: ``array<struct<key string, value binary>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BONUS_HEADER = "surpriseBonus"
TYPE_HEADER = "__TypeId__"


def last_header(headers: Column | str, key: str) -> Column:
    """Value bytes of the last header with exactly this key, or null."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.try_element_at(F.filter(h, lambda e: e["key"] == F.lit(key)), F.lit(-1))["value"]


def has_header(headers: Column | str, key: str) -> Column:
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.coalesce(F.exists(h, lambda e: e["key"] == F.lit(key)), F.lit(False))


def header_text(headers: Column | str, key: str) -> Column:
    """The last header's value as text, or null if it is not UTF-8."""
    return F.try_validate_utf8(last_header(headers, key).cast("string"))


def is_digits(value: Column) -> Column:
    """Whether bytes are ASCII decimal digits and nothing else."""
    return F.hex(value).rlike(r"^(3[0-9])+\z")


def header_digits(headers: Column | str, key: str) -> Column:
    """The last header's value read as ASCII decimal digits, as an int.

    Null when the header is absent or its value is not all ASCII digits (or
    does not fit an int).
    """
    return F.when(is_digits(last_header(headers, key)), header_text(headers, key).try_cast("int"))


def bonus_headers(percent: Column) -> Column:
    """A one-element header list carrying the bonus percentage as ASCII digits."""
    return F.array(F.struct(F.lit(BONUS_HEADER).alias("key"),
                            F.encode(percent.cast("string"), "US-ASCII").alias("value")))
