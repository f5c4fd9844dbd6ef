"""Record keys and generated identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def storage_key(text: Column | str) -> Column:
    """Standard padded Base64 of the UTF-8 text, on one line.

    Spark's ``base64`` breaks long output into 76-character lines; storage keys
    must not contain line breaks, so they are removed.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.base64(F.encode(t, "UTF-8")), "[\r\n]", "")


def letters_from(seed: Column, length: int = 8) -> Column:
    """``length`` upper-case ASCII letters derived from ``seed`` by hashing.

    A function of the seed only, so a retried request gets the same number.
    Each letter takes one byte of the SHA-256 digest (so up to 32 letters).
    """
    if not 1 <= length <= 32:
        raise ValueError("length must be between 1 and 32")
    digest = F.sha2(seed.cast("string"), 256)
    letters = [
        F.char(F.lit(65) + F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") % 26)
        for i in range(length)
    ]
    return F.concat(*letters)


def prefixed_code(prefix: str, seed: Column, length: int = 6) -> Column:
    """``prefix`` plus ``length`` upper-case alphanumerics derived from ``seed``.

    Used for payment (``PAY-``) and purchase (``CP-WEB-``, ``CP-MOBILE-``)
    numbers.
    """
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    digest = F.sha2(F.concat(F.lit(prefix), seed.cast("string")), 256)
    chars = [
        F.substring(F.lit(alphabet),
                    F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") % 36 + 1, 1)
        for i in range(length)
    ]
    return F.concat(F.lit(prefix), *chars)
