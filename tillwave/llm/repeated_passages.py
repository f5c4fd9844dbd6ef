"""Removing passages that an earlier document already has.

A passage repeats if 50 consecutive words of one document also stand in a
document with a smaller id.  Comparing all such windows would shuffle a row for
every word of the table, so the work is narrowed in three steps:

1. Of the short phrases in each window the one with the smallest hash is taken.
   Equal windows choose the same phrase, so a repeated window has a phrase that
   recurs, and only about one phrase in twenty is ever looked at.
2. The phrases that recur in different documents are compiled into
   Aho-Corasick automata, one for each shard of documents with the phrases of
   that shard.  Every document streams through its automaton once, which finds
   each place of each phrase.
3. Only the windows that chose one of these phrases are compared, by hash, and
   the first document of each is found.

Of documents with equal texts only the first is searched: every window of the
others starts there too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents, with_row, written

WINDOW_WORDS = 50
PHRASE_WORDS = 6
SHARD_BYTES = 8 << 20
BLOCK_WORDS = 100_000
#: Multipliers of two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
START_BITS = 40
#: Stands for the starts of all windows of a text.
WHOLE_TEXT = (1 << START_BITS) - 1


class Words:
    """Consecutive words of a text, joined by single spaces, with hashes of any stretch of them."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, words: list[bytes]):
        self.joined = b" ".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def hashes(self, size: int, base: int) -> np.ndarray:
        """A hash of every ``size`` consecutive words."""
        power, inverse = self._powers_of(base, len(self.joined))
        sums = np.zeros(len(self.joined) + 1, np.uint64)
        np.cumsum(np.frombuffer(self.joined, np.uint8) * power[:len(self.joined)], out=sums[1:])
        first, last = self.starts[:len(self.starts) - size + 1], self.ends[size - 1:]
        value = (sums[last] - sums[first]) * inverse[first]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))

    @classmethod
    def _powers_of(cls, base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
        if base not in cls._powers or len(cls._powers[base][0]) < length:
            size = 1 << max(16, length.bit_length())
            cls._powers[base] = tuple(
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, factor, np.uint64)]))
                for factor in (base, pow(base, -1, 1 << 64)))
        return cls._powers[base]


def blocks(text: bytes, window: int) -> Iterator[tuple[int, Words]]:
    """The words of a text in overlapping blocks, so that each window lies whole in one of them."""
    words = text.split()  # bytes are split at ASCII white space alone
    for at in range(0, len(words) - window + 1, BLOCK_WORDS):
        yield at, Words(words[at:at + BLOCK_WORDS + window - 1])


def _sliding(values: np.ndarray, width: int, of=np.minimum) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values, done = of(values[:-done], values[done:]), 2 * done
    return of(values[:len(values) - width + done], values[width - done:])


def chosen_phrases(text: bytes, window: int = WINDOW_WORDS, size: int = PHRASE_WORDS) -> set[bytes]:
    """The phrase with the smallest hash of every window."""
    found = set()
    for _, words in blocks(text, window):
        hashes, width = words.hashes(size, BASES[0]), window - size + 1
        smallest = _sliding(hashes, width)
        none = np.zeros(width - 1, np.uint64)
        # The largest minimum among the windows around a phrase is its own hash if one of them chose it.
        chosen = np.flatnonzero(hashes == _sliding(np.concatenate([none, smallest, none]), width, np.maximum))
        found.update(words.joined[words.starts[i]:words.ends[i + size - 1]] for i in chosen)
    return found


def windows_around(text: bytes, automaton, window: int = WINDOW_WORDS, size: int = PHRASE_WORDS):
    """Starts and two hashes of all windows whose own phrase, that of the smallest hash, is in the automaton."""
    found = []
    for at, words in blocks(text, window):
        # One character for each byte, so that places in the text are places in the bytes.
        ends = np.fromiter((end for end, _ in automaton.iter(f" {words.joined.decode('latin-1')} ")), np.int64)
        if not len(ends):
            continue
        phrases, width = words.hashes(size, BASES[0]), window - size + 1
        located = np.full(len(phrases), np.iinfo(np.uint64).max)
        places = np.searchsorted(words.ends, ends - 1) - size + 1
        located[places] = phrases[places]
        starts = np.flatnonzero(_sliding(located, width) == _sliding(phrases, width))
        found.append((starts + at, *(words.hashes(window, base)[starts] for base in BASES)))
    return [np.concatenate(part) for part in zip(*found)] if found else None


def _salt(text: bytes) -> int:
    """Tells rows apart that share an id but not a text."""
    return zlib.crc32(text) & 0xFFFF


def repeated_starts(docs: DataFrame, window: int = WINDOW_WORDS, size: int = PHRASE_WORDS) -> DataFrame:
    """``doc_id`` and ``starts`` of the windows that a document with a smaller id has too.

    Each start carries a salt of its text above ``START_BITS``.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    long = docs.filter(F.octet_length("text") >= 2 * window - 1)
    texts = long.select("doc_id", F.col("text").cast("binary").alias("body"))
    total = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(1 + total // SHARD_BYTES)).alias("shard")
    texts = texts.select("*", shard)
    salt = F.shiftleft(F.crc32(F.col("text").cast("binary")) % 65536, START_BITS)
    digests = written(long.select("doc_id", F.sha2("text", 256).alias("digest"), (salt + WHOLE_TEXT).alias("start")), "digests")
    groups = written(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .filter("first < last").drop("last"), "equal-texts")
    copies = written(digests.join(groups, "digest").filter("doc_id > first").select("doc_id", "start"), "copies")

    def choose(batches):
        for batch in batches:
            phrases = [list(chosen_phrases(text, window, size)) for text in batch["body"].to_pylist()]
            rows = np.repeat(np.arange(len(phrases)), list(map(len, phrases)))
            yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), batch["shard"].take(pa.array(rows)),
                                   pa.array([p for part in phrases for p in part], pa.binary())], ["doc_id", "shard", "body"])

    recurring = (texts.mapInArrow(choose, f"doc_id {ids}, shard long, body binary").groupBy("body")
                 .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.collect_set("shard").alias("shards"))
                 .filter("first < last").select(F.explode("shards").alias("shard"), "body"))
    # In each shard the copies (``is_text`` is null, ``body`` their start) and the phrases come first, and the documents
    # stream through the automaton made of these.
    stream = (texts.withColumn("is_text", F.lit(True))
              .unionByName(recurring.withColumns({"is_text": F.lit(False), "doc_id": F.lit(None).cast(ids)}))
              .unionByName(copies.select("doc_id", shard, F.col("start").cast("string").cast("binary").alias("body"),
                                       F.lit(None).cast("boolean").alias("is_text")))
              .repartition("shard").sortWithinPartitions("shard", "is_text"))

    def locate(batches):
        import ahocorasick

        shard, automaton, ready, copied = None, None, False, set()
        for batch in batches:
            rows, starts, hashes, checks = [], [], [], []
            columns = (batch[name].to_pylist() for name in ("shard", "doc_id", "is_text", "body"))
            for i, (of, doc_id, is_text, body) in enumerate(zip(*columns)):
                if of != shard:
                    shard, automaton, ready, copied = of, ahocorasick.Automaton(ahocorasick.STORE_LENGTH), False, set()
                if is_text is None:
                    copied.add((doc_id, int(body) >> START_BITS))
                    continue
                if not is_text:
                    automaton.add_word(f" {body.decode('latin-1')} ")
                    continue
                if not ready:
                    automaton.make_automaton()
                    ready = True
                if len(automaton) and (doc_id, _salt(body)) not in copied and (found := windows_around(body, automaton, window, size)):
                    rows.append(np.full(len(found[0]), i))
                    starts.append(found[0] + (_salt(body) << START_BITS))
                    hashes.append(found[1].view(np.int64))
                    checks.append((found[2] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            if rows:
                yield pa.record_batch([batch["doc_id"].take(pa.array(np.concatenate(rows))),
                                       *(pa.array(np.concatenate(part)) for part in (starts, hashes, checks))],
                                      ["doc_id", "start", "hash", "check"])

    windows = written(stream.mapInArrow(locate, f"doc_id {ids}, start long, hash long, check int"), "windows")
    first = written(windows.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .filter("first < last").drop("last"), "first-documents")
    return (windows.join(first, ["hash", "check"]).filter("doc_id > first").select("doc_id", "start").unionByName(copies)
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def keep_first_passages(docs: DataFrame, window: int = WINDOW_WORDS, size: int = PHRASE_WORDS,
                        as_is: bool = False) -> DataFrame:
    """Removes each word that lies in a window which also starts in a document with a smaller id.

    Returns ``row`` (a struct of the input columns but ``text``), ``n_words``,
    ``n_removed`` and ``kept_text``, the other words joined by one space; with
    ``as_is``, a text that loses nothing stays as it is.  Words are separated by
    ASCII white space; a null text has none.  Rows without an id lose nothing
    and take nothing from others.
    """
    found = repeated_starts(docs, window, size)
    rest = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row"),
                       "doc_id", F.col("text").cast("binary").alias("body"))

    def remove(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for body, starts in zip(batch["body"].to_pylist(), batch["starts"].to_pylist()):
                words = (body or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if starts:
                    at = np.array(starts)
                    at = at[at >> START_BITS == _salt(body)] & ((1 << START_BITS) - 1)
                    if len(at) and at.max() == WHOLE_TEXT:
                        at = np.arange(max(0, len(words) - window + 1))
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                    gone = np.cumsum(gone)
                    words = [word for word, n in zip(words, gone.tolist()) if not n]
                counts.append(len(gone) - 1)
                removed.append(len(gone) - 1 - len(words))
                same = as_is and len(words) == counts[-1]
                kept.append(body if same else b" ".join(words))
            yield pa.record_batch([batch["row"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    return rest.join(found, "doc_id", "left").select("row", "body", "starts").mapInArrow(
        remove, with_row(rest, "n_words long, n_removed long, kept_text string"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a digest of the words that stay."""
    return keep_first_passages(documents(spark, tables_dir).select("doc_id", "text")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; texts without any, and all other columns, stay as they are."""
    return keep_first_passages(docs, as_is=True).select(*[
        (F.col("kept_text") if name == "text" else F.col("row").getField(name)).alias(name) for name in docs.columns])
