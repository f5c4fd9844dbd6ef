"""Card numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The leftmost run of 12 consecutive ASCII digits; everything before it is kept.
_FIRST_TWELVE_DIGITS = r"(?s)^(.*?)[0-9]{12}"


def mask_card(card: Column | str) -> Column:
    """Replace the first run of 12 consecutive digits with 12 asterisks.

    Only the leftmost run is masked: a 16-digit number keeps its last four
    digits, a 24-digit one its last twelve.  Numbers written in separated
    groups, shorter numbers and free text contain no such run and stay as they
    are - a known limit of this mask, so such values must never be logged.
    """
    c = F.col(card) if isinstance(card, str) else card
    return F.regexp_replace(c, _FIRST_TWELVE_DIGITS, "$1" + "*" * 12)
