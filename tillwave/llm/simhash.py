"""Near-duplicates by SimHash fingerprints that differ in few bits.

To find fingerprints within ``most`` bits, each is cut into ``most + 1``
segments that form a ring.  If two differ in at most ``most`` bits, some segment
starts a chain whose first ``n`` segments differ in at most
``n * most / (most + 1)`` bits, for every ``n``.  So its first segment is equal
and the second differs in one bit at most, which leaves one of its halves
equal: these bits are the key on which candidates meet.  The budgets of the
longer chains then remove most candidates before the whole distance is taken.

Equal fingerprints count once.  Among those that share a key, each is linked
to one fingerprint found before it, not to all, so a large group of near
copies gives about as many links as it has members.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.components import components
from tillwave.llm.tables import documents, written

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
TEXTS_AT_ONCE = 500
HASHES_AT_ONCE = 1 << 16
#: Fingerprints of one key that are compared with each other; more are divided by further bits.
COMPARED_AT_ONCE = 10_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A signed 64-bit fingerprint: a bit is set if it is set in over half the shingle hashes.

    Words are separated by ASCII white space, A-Z count as a-z.  A text of
    fewer words than a shingle is one shingle; without words it gives 0.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends)]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:])]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.array(hashes[at:at + HASHES_AT_ONCE], dtype=">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each text; a null text has no words."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = [fingerprint(text, shingle_words) for text in part["text"].to_pylist()]
                yield pa.record_batch([part["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(run, f"doc_id {ids}, fingerprint long"))


def _rotated(bits: int) -> Column:
    value = F.col("fingerprint")
    return value if not bits else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def near_links(distinct: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``node`` rows whose ``fingerprint`` values differ in at most ``most`` bits.

    Fingerprints are distinct.  Two within the distance may be linked through
    others instead of directly.
    """
    if not 1 <= most <= 15:
        raise ValueError("most must lie between 1 and 15")
    segments = most + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    keyed = []
    for i in range(segments):
        rotated = _rotated(bounds[i])
        width = bounds[i + 1] - bounds[i]
        after = bounds[(i + 1) % segments + 1] - bounds[(i + 1) % segments]
        first = F.shiftrightunsigned(rotated, 64 - width)
        for low, high in ((0, after // 2), (after // 2, after)):
            part = F.shiftrightunsigned(F.shiftleft(rotated, width + low), 64 - (high - low))
            keyed.append(F.struct((F.shiftleft(first, 40).bitwiseOR(F.shiftleft(part, 8))
                                   .bitwiseOR(F.lit(2 * i + (low > 0)))).alias("key"), rotated.alias("bits")))
    ids = distinct.schema["node"].dataType.simpleString()

    def run(batches):
        keys, bits, nodes = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            bits = np.concatenate([bits, batch["bits"].to_numpy().view(np.uint64)])
            nodes = np.concatenate([nodes, batch["node"].to_numpy()])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            yield linked(keys[:last], bits[:last], nodes[:last])
            keys, bits, nodes = keys[last:], bits[last:], nodes[last:]
        yield linked(keys, bits, nodes)

    def linked(keys, bits, nodes):
        found = [np.zeros((0, 2), np.int64)]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            group = slice(start, start + size)
            order = np.argsort(nodes[group], kind="stable")
            found += group_links(bits[group][order], nodes[group][order], bounds, most)
        pairs = np.concatenate(found)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (distinct.select("node", F.explode(F.array(*keyed)).alias("at")).select("node", "at.key", "at.bits")
            .repartition("key").sortWithinPartitions("key").mapInArrow(run, f"a {ids}, b {ids}"))


def group_links(bits: np.ndarray, nodes: np.ndarray, bounds: list[int], most: int) -> list[np.ndarray]:
    """Links that join the fingerprints of one key into its groups.

    The bits in which a large key's fingerprints differ are cut into ``most + 1``
    pieces.  Two within the distance agree in one of them, so only fingerprints
    that share a piece are compared, and these are cut again while they are many.
    """
    differing = np.bitwise_or.reduce(bits ^ bits[0])
    places = [place for place in range(64) if int(differing) >> place & 1]
    if len(bits) <= COMPARED_AT_ONCE or len(places) <= most:
        return spanning_links(bits, nodes, bounds, most)
    found = []
    for piece in np.array_split(places, most + 1):
        value = bits & np.uint64(sum(1 << int(place) for place in piece))
        order = np.argsort(value, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(value[order])) + 1):
            if len(group) > 1:
                found += group_links(bits[group], nodes[group], bounds, most)
    return found


def spanning_links(bits: np.ndarray, nodes: np.ndarray, bounds: list[int], most: int) -> list[np.ndarray]:
    """Links that join the fingerprints of one key into its groups, one link for each but the first of a group."""
    found, rest = [], np.arange(len(bits))
    open_ = []
    while len(rest):
        if not open_:
            open_, rest = [rest[0]], rest[1:]
        at = open_.pop()
        near = np.arange(len(rest))
        for n in range(2, most + 2):
            chain = np.uint64((1 << 64) - (1 << 64 - bounds[n])) if n <= most else np.uint64((1 << 64) - 1)
            apart = np.bitwise_count((bits[rest[near]] ^ bits[at]) & chain)
            near = near[apart <= n * most // (most + 1)]
        if len(near):
            found.append(np.stack([nodes[rest[near]], np.full(len(near), nodes[at])], axis=1))
            open_.extend(rest[near])
            rest = np.delete(rest, near)
    return found


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``most`` differing bits.  A document without an id belongs to the
    group of its fingerprint and makes no links of its own.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = components(near_links(distinct.filter("node IS NOT NULL"), most))
    reached = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(reached, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its fingerprint in hexadecimal digits and its group of near copies."""
    return near_groups(documents(spark, tables_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id.

    Rows that share a ``doc_id`` are one document and stay or go together;
    rows without one stay.
    """
    dropped = (near_groups(docs).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
               .filter("NOT stays").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{name}`") for name in docs.columns])
