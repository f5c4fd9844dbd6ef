"""Near-duplicates by MinHash: documents whose sets of word shingles overlap by a stated share.

Each set gives a signature of ``SIGNATURE`` components of ``BITS`` bits; two sets
of similarity ``s`` differ in about ``1 - s`` of them.  At a similarity of 0.8,
two in ten thousand pairs differ in more than ``MOST_APART`` components.  Those
within that distance are all found: the signature is cut into ``CHUNKS`` chunks,
and by the pigeonhole principle some chunk differs in no more components than
its share of the distance.  For every choice of that many components to leave
out, the others are a key, on which candidates meet.

Candidates close by signature are joined into families, and within a family the
full sets are compared, so the signature alone links nothing.  Documents of
equal sets count once.  A large key or family is dealt over blocks, and every
two blocks meet in a task of their own, which returns links that connect its
members instead of all pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.components import components
from tillwave.llm.tables import documents, written

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
SIGNATURE = 32
BITS = 16
MOST_APART = 15
CHUNKS = 8
TEXTS_AT_ONCE = 500
HASHES_AT_ONCE = 4096
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 1 << 20
COLUMNS_AT_ONCE = 4096
#: One odd multiplier for each component.
MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, 1 << 63, SIGNATURE, np.uint64) | np.uint64(1)


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the different ``size``-word shingles; fewer words are one shingle, none give none."""
    import xxhash

    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends)]
    return np.unique(np.array([xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(starts, ends[size - 1:])], np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low bits of the smallest product with each multiplier."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        np.minimum(least, (hashes[at:at + HASHES_AT_ONCE, None] * MULTIPLIERS).min(axis=0), out=least)
    return least.astype(f"<u{BITS // 8}")


def chunk_errors(most: int = MOST_APART, chunks: int = CHUNKS) -> list[int]:
    """Errors to allow in each chunk, so that ``most`` errors can't exceed the allowance of all of them."""
    return [(most + 1) // chunks - 1 + (i < (most + 1) % chunks) for i in range(chunks)]


def kept_components(most: int = MOST_APART, chunks: int = CHUNKS) -> list[tuple[int, ...]]:
    """The components of each key: those of a chunk without every choice of its allowed errors."""
    bounds = [SIGNATURE * i // chunks for i in range(chunks + 1)]
    return [kept for i, errors in enumerate(chunk_errors(most, chunks)) if errors >= 0
            for kept in combinations(range(bounds[i], bounds[i + 1]), bounds[i + 1] - bounds[i] - errors)]


def signature_keys(signatures: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row and each choice of components."""
    keys = []
    for nth, kept in enumerate(kept_components()):
        key = np.full(len(signatures), nth, np.uint64)
        for component in kept:
            key = (key ^ signatures[:, component]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def spanning_links(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Of a matrix of links, as many as join the nodes into its groups, one for each but the first of a group."""
    found, rest, open_ = [np.zeros((0, 2), nodes.dtype)], np.arange(len(nodes)), []
    while len(rest):
        if not open_:
            open_, rest = [rest[0]], rest[1:]
        at = open_.pop()
        near = linked[at, rest]
        if near.any():
            found.append(np.stack([nodes[rest[near]], np.full(near.sum(), nodes[at])], axis=1))
            open_.extend(rest[near])
            rest = rest[~near]
    return np.concatenate(found)


def close_signatures(signatures: list[bytes]) -> np.ndarray:
    """Which two signatures differ in at most ``MOST_APART`` components."""
    rows = np.frombuffer(b"".join(signatures), f"<u{BITS // 8}").reshape(-1, SIGNATURE)
    apart = np.zeros((len(rows), len(rows)), np.uint8)
    for component in rows.T:
        apart += component[:, None] != component
    return apart <= MOST_APART


def similar_sets(sets: list[bytes], percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """Which two sets of hashes have an intersection of at least ``percent`` of their union."""
    sizes = np.array([len(part) // 8 for part in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one set alone is in no intersection
    of, column = of[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS_AT_ONCE]))
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[of[part], column[part] - first] = 1
        both += (holds @ holds.T).astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def links_within(rows: DataFrame, group: str, value: str, test, shingle_count: str = "0") -> DataFrame:
    """Links (``a``, ``b``) that join all ``node`` rows of a group whose values pass ``test``, directly or through others.

    ``test`` takes a list of values and returns the matrix of links between
    them.  Groups of over ``BLOCK_ROWS`` rows, or ``BLOCK_SHINGLES`` in the sum
    of ``shingle_count``, are dealt over blocks.
    """
    kind = rows.schema["node"].dataType.simpleString()
    sizes = written(rows.groupBy(group).agg(F.count("*").alias("rows"), F.sum(F.expr(shingle_count)).alias("shingles"))
                    .filter("rows > 1").select(group, F.expr(
                        f"CAST(greatest(ceil(rows / {BLOCK_ROWS}), ceil(shingles / {BLOCK_SHINGLES})) AS INT) AS blocks")), "group-sizes")
    dealt = (rows.join(sizes, group).withColumn("block", F.expr("CAST(pmod(xxhash64(node), blocks) AS INT)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select(group, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", value)
             .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high"))

    def run(batches):
        task, nodes, values = None, [], []

        def found():
            links = spanning_links(test(values), np.array(nodes)) if len(nodes) > 1 else np.zeros((0, 2), np.int64)
            return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"]).cast(links_schema)

        links_schema = None
        for batch in batches:
            links_schema = links_schema or pa.schema([("a", batch.schema.field("node").type), ("b", batch.schema.field("node").type)])
            columns = (batch[name].to_pylist() for name in (group, "low", "high", "node", value))
            for *of, node, content in zip(*columns):
                if of != task:
                    if len(nodes) > 1:
                        yield found()
                    task, nodes, values = of, [], []
                nodes.append(node)
                values.append(content)
        if len(nodes) > 1:
            yield found()

    return dealt.mapInArrow(run, f"a {kind}, b {kind}")


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set (null without words) and ``signature`` of each text."""
    import xxhash

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = [shingles(text) for text in part["text"].to_pylist()]
                yield pa.record_batch([
                    part["doc_id"], pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None for hashes in sets], pa.binary()),
                    pa.array([signature(hashes).tobytes() for hashes in sets], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "signature"])

    return _texts(docs).mapInArrow(
        run, f"doc_id {_kind(docs)}, n_shingles long, digest binary, signature binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def families(distinct: DataFrame) -> DataFrame:
    """``node`` and ``family`` of the sets that are joined by close signatures to others."""
    def run(batches):
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), f"<u{BITS // 8}").reshape(-1, SIGNATURE)
            keys = signature_keys(rows)
            nodes = batch["node"].take(pa.array(np.repeat(np.arange(len(keys)), keys.shape[1])))
            yield pa.record_batch([nodes, pa.array(keys.ravel())], ["node", "key"])

    kind = distinct.schema["node"].dataType.simpleString()
    keyed = distinct.select("node", "signature").mapInArrow(run, f"node {kind}, key long")
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most").select("key")
    meeting = written(written(keyed, "signature-keys").join(shared, "key"), "shared-keys")
    links = links_within(meeting.join(distinct.select("node", "signature"), "node"), "key", "signature", close_signatures)
    return components(links).select("node", F.col("component").alias("family"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between documents whose shingle sets overlap by at least
    ``SIMILAR_PERCENT`` of their union; ``kept`` marks that document.  A
    null text counts as empty, and a text without words is linked with nothing.
    A row without an id stays and makes no links of its own; rows that share an
    id are one document.
    """
    prints = written(signatures(docs), "signatures")
    distinct = written(prints.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("signature").alias("signature"), F.max("n_shingles").alias("n_shingles")), "distinct-sets")
    near = written(families(distinct.filter("node IS NOT NULL")), "families")

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = [shingles(text) for text in part["text"].to_pylist()]
                yield pa.record_batch([part["node"], part["family"], pa.array(map(len, sets), pa.int64()),
                                       pa.array([hashes.tobytes() for hashes in sets], pa.binary())],
                                      ["node", "family", "n_shingles", "shingles"])

    members = _texts(docs).join(near.hint("merge"), F.col("doc_id") == F.col("node")).select("node", "family", "text").mapInArrow(
        run, f"node {_kind(docs)}, family {_kind(docs)}, n_shingles long, shingles binary")
    groups = components(links_within(written(members, "family-sets"), "family", "shingles", similar_sets, "n_shingles"))
    reached = distinct.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return (prints.filter("digest IS NOT NULL").join(reached, "digest").select("doc_id", "n_shingles", "component_id")
            .unionByName(prints.filter("digest IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of near-duplicates and whether it is the one that stays."""
    return similar_groups(documents(spark, tables_dir))
