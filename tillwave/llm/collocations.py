"""Phrases of 2 to 4 words that occur together more often than their parts do.

A phrase is cut in two after each of its words.  Its score compares how often it
occurs with how often both parts do, and the weakest cut counts.  Phrases that
mostly occur inside a longer one are left out.

Counts are kept as two sorted streams.  In prefix order a phrase follows
directly on its own beginnings, so one pass over the stream, with the open
beginnings on a stack, gives the counts of all of them; in suffix order the same
pass gives the counts of all endings.  The two streams are then merge-joined.

A phrase of ``least`` occurrences has no rarer part.  So words are counted first,
then pairs of frequent words, then phrases of three words whose pairs are
frequent.  Most of these are rare, so only a number made from their words is
counted for them.  The last pass counts the phrases themselves, those that these
counts leave.  Frequent parts are told by bit tables of limited size; a false hit,
or two phrases with the same number, costs some work and changes nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.rdd import portable_hash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents, written

MOST_WORDS = 4
LEAST_TIMES = 30
INSIDE_PERCENT = 80
BEST = 2000
BREAK = b"\xff"  # in no UTF-8 text
#: Lower-cases A-Z and turns punctuation that ends a piece, and line ends, into breaks.
PIECES = bytes(255 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
BITMAP_SLOTS = 32768  # slots in one value of bitmap_construct_agg
SLOTS_PER_PHRASE = 16
MOST_SLOTS = 1 << 29  # 64 MB of bit table
COUNTS_AT_ONCE = 400_000
CODES_AT_ONCE = 1_000_000
MIX = 6364136223846793005  # spreads the codes of phrases over 64 bits


def tokens(text: bytes) -> list[bytes]:
    """The words of a text, with ``BREAK`` between its pieces."""
    return text.translate(PIECES).replace(BREAK, b" \xff ").split()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")


def _counted(docs: DataFrame, count) -> DataFrame:
    """``lang``, ``phrase`` and the sum of ``n`` over all texts; ``count(lang, tokens)`` gives the phrases of one text."""
    def batch_of(counts):
        langs = [lang for lang, of in counts.items() for _ in range(len(of))]
        return pa.record_batch([pa.array(langs, pa.string()),
                                pa.array([phrase for of in counts.values() for phrase in of], pa.binary()).cast(pa.string()),
                                pa.array([n for of in counts.values() for n in of.values()], pa.int64())], ["lang", "phrase", "n"])

    def run(batches):
        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                count(counts[lang], lang, tokens(text))
                if sum(map(len, counts.values())) > COUNTS_AT_ONCE:
                    yield batch_of(counts)
                    counts = defaultdict(Counter)
        yield batch_of(counts)

    return _texts(docs).mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language, and under the empty phrase how many words there are."""
    def count(counts, lang, words):
        counts.update(words)
        breaks = counts.pop(BREAK, 0)
        counts[b""] += len(words) - breaks

    return _counted(docs, count)


def word_codes(words: list[bytes], lang: str) -> np.ndarray:
    """A number for each word of a language, the same in all tasks, as Spark starts its Python workers with one hash seed."""
    portable_hash("")  # fails if a worker has no such seed
    return np.fromiter(map(hash, words), np.int64, len(words)) ^ hash(lang)


def codes_of_words(counts: DataFrame) -> DataFrame:
    """The ``code`` of each counted word."""
    def run(batches):
        for batch in batches:
            codes = [word_codes([word.encode()], lang) for lang, word in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())]
            yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.int64), *codes]))], ["code"])

    return counts.select("lang", "phrase").mapInArrow(run, "code long")


def frequent_slots(counts: DataFrame):
    """A broadcast bit table of the slots of all codes in ``counts``."""
    slots = BITMAP_SLOTS
    while slots < min(MOST_SLOTS, SLOTS_PER_PHRASE * counts.count()):
        slots *= 2
    nth = (F.pmod("code", F.lit(slots)) + 1).alias("nth")
    bitmaps = counts.select(nth).groupBy(F.bitmap_bucket_number("nth").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("nth")).alias("bits"))
    bits = np.zeros(slots // 8, np.uint8)
    for bucket, part in bitmaps.toLocalIterator():
        start = (bucket - 1) * BITMAP_SLOTS // 8
        bits[start:start + len(part)] = np.frombuffer(part, np.uint8)
    return counts.sparkSession.sparkContext.broadcast(bits)


def frequent_runs(words: list[bytes], lang: str, tables: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """The phrases that can be frequent by ``tables``, the bit tables of the frequent phrases of 1, 2, ... words.

    By length, up to one word more than there are tables: the code of the phrase at each place, and whether it lies
    in one piece and is, like every shorter phrase in it, in the table of its length.
    """
    single = codes = word_codes([*words, BREAK], lang)
    whole = codes != codes[-1]
    found = []
    for size in range(1, len(tables) + 2):
        if size > 1:
            codes = codes[:-1] * MIX + single[size - 1:]
            whole = whole[:-1] & whole[1:]
        if size <= len(tables):
            bits = tables[size - 1].value
            at = codes & (8 * len(bits) - 1)
            whole = whole & (bits[at >> 3] >> (at & 7) & 1).astype(bool)
        found.append((codes, whole))
    return found


def code_counts(docs: DataFrame, tables: list) -> DataFrame:
    """``code`` and ``n``: how often the phrases of one word more than there are ``tables`` occur, if all shorter ones in them are frequent.

    Phrases that share a code are counted together.
    """
    def run(batches):
        def batch_of(codes):
            code, n = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
            return pa.record_batch([pa.array(code), pa.array(n)], ["code", "n"])

        codes, held = [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found, whole = frequent_runs(tokens(text), lang, tables)[-1]
                codes.append(found[whole])
                held += len(codes[-1])
                if held > CODES_AT_ONCE:
                    yield batch_of(codes)
                    codes, held = [], 0
        yield batch_of(codes)

    return _texts(docs).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def frequent_tables(docs: DataFrame, single: DataFrame, least: int) -> list:
    """Bit tables of the phrases of 1, 2, ... words that occur ``least`` times, up to one word less than the longest; ``single`` has the words."""
    tables = [frequent_slots(written(codes_of_words(single), "frequent-codes"))]
    while len(tables) < MOST_WORDS - 1:
        tables.append(frequent_slots(written(code_counts(docs, tables).filter(F.col("n") >= least), "frequent-codes")))
    return tables


def phrase_counts(docs: DataFrame, tables: list) -> DataFrame:
    """How often each phrase of 2 or more words occurs, up to one word more than there are ``tables``, if it can be frequent by them."""
    def count(counts, lang, words):
        for size, (_, whole) in enumerate(frequent_runs(words, lang, tables)[1:], 2):
            counts.update(b" ".join(words[i:i + size]) for i in np.flatnonzero(whole).tolist())

    return _counted(docs, count)


def beginnings(phrases: DataFrame) -> DataFrame:
    """``phrases`` (``lang``, ``words``, ``n``) with ``starts``: how often its first 1, 2, ... words occur.

    Sorted by range over all tasks.  What a task's first phrase lacks, since it
    lies in the task before, is looked up: at most one row for each task and length.
    """
    def run(batches):
        part, open_ = TaskContext.get().partitionId(), []
        for batch in batches:
            starts = []
            for lang, words, n in zip(*(batch[name].to_pylist() for name in ("lang", "words", "n"))):
                while open_ and (open_[-1][0] != lang or open_[-1][1] != words[:len(open_[-1][1])]):
                    open_.pop()
                found = [None] * (len(words) - 1)
                for _, begun, times in open_:
                    found[len(begun) - 1] = times
                starts.append(found)
                open_.append((lang, words, n))
            yield pa.record_batch([*(batch[name] for name in ("lang", "words", "n")), pa.array(starts, pa.list_(pa.int64())),
                                   pa.array([part] * batch.num_rows, pa.int32())], ["lang", "words", "n", "starts", "part"])

    ordered = written(phrases.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words").mapInArrow(
        run, "lang string, words array<string>, n long, starts array<long>, part int"), "in-order")
    first = ordered.groupBy("part").agg(F.min(F.struct("lang", "words")).alias("first"))
    lacking = first.select("part", "first.lang", F.explode(F.expr(
        "transform(sequence(1, size(first.words)), i -> slice(first.words, 1, i))")).alias("words"))
    found = (phrases.join(F.broadcast(lacking), ["lang", "words"]).groupBy("part")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.size("words"), "n"))).alias("before")))
    return ordered.join(F.broadcast(found), "part", "left").select(
        "lang", "words", "n", F.expr("transform(starts, (n, i) -> coalesce(n, before[i + 1]))").alias("starts"))


def collocations(docs: DataFrame, least: int = LEAST_TIMES, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language by score: ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of the parts at its weakest cut), ``n`` (all words of the language) and ``score``.

    A null language counts as ``und``; null and empty texts have no words.
    """
    words = written(word_counts(docs).filter((F.col("n") >= least) | (F.col("phrase") == "")), "frequent-words")
    totals, single = words.filter("phrase = ''").select("lang", F.col("n").alias("total")), words.filter("phrase <> ''")
    longer = phrase_counts(docs, frequent_tables(docs, single, least)).filter(F.col("n") >= least)
    phrases = written(single.unionByName(longer)
                      .select("lang", F.split("phrase", " ").alias("words"), "n"), "phrase-counts")

    ends = beginnings(phrases.withColumn("words", F.reverse("words"))).select(
        "lang", F.reverse("words").alias("words"), F.col("starts").alias("ends"))
    both = written(beginnings(phrases).filter("size(words) > 1").join(ends.hint("merge"), ["lang", "words"]), "both-orders")
    # A phrase that makes up most of what it begins or ends with stands for it.
    inside = [both.filter(f"size(words) > 2 AND 100 * CAST(n AS DECIMAL(20)) >= {INSIDE_PERCENT} * CAST({part}[size(words) - 2] AS DECIMAL(20))")
              .select("lang", F.expr(f"slice(words, {first}, size(words) - 1)").alias("words")) for part, first in (("starts", 1), ("ends", 2))]
    cuts = F.expr("""transform(starts, (l, i) -> named_struct(
        'score', CAST(2000000 * CAST(n AS DECIMAL(20)) div (CAST(l AS DECIMAL(20)) + ends[size(starts) - 1 - i]) AS LONG),
        'at', i, 'l', l, 'r', ends[size(starts) - 1 - i]))""")
    scored = (both.join(inside[0].unionByName(inside[1]).hint("merge"), ["lang", "words"], "left_anti")
              .withColumn("cut", F.array_min(cuts)).join(totals, "lang")
              .select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
                      F.col("total").alias("n"), "cut.score"))
    ranked = scored.withColumn("rank", F.expr(
        "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("long")).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of each language over all documents."""
    return collocations(documents(spark, tables_dir).select("lang", "text"))
