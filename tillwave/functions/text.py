"""Words in free-text feedback."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment vocabularies of the feedback jobs.
GOOD_WORDS = ("happy", "good", "helpful")
BAD_WORDS = ("angry", "sad", "bad")


def tokens(text: Column | str) -> Column:
    """Lower-case tokens of a message.

    Every character that is not an ASCII letter or a space is deleted without
    leaving a space (``not-bad`` becomes ``notbad``), the rest is lower-cased
    and split on runs of spaces.  Empty tokens from leading blanks are dropped.
    """
    t = F.col(text) if isinstance(text, str) else text
    cleaned = F.lower(F.regexp_replace(t, "[^A-Za-z ]", ""))
    return F.filter(F.split(cleaned, " +"), lambda w: w != F.lit(""))


def distinct_words_in(text: Column | str, vocabulary: tuple[str, ...]) -> Column:
    """The distinct vocabulary words present among the message's tokens."""
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    return F.array_intersect(F.array_distinct(tokens(text)), vocab)
