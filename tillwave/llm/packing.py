"""Packing documents into training sequences of balanced cost.

A transformer spends time on a piece of ``n`` tokens that grows with ``n`` and,
through attention within the piece, with its square.  Whole sequences are cut
off long documents; the tails go, longest first, to the sequence of the lowest
cost so far that has room for them.  The sequences of a block have exactly as
much room as its tails have tokens: full ones, and for the rest powers of two,
which need no padding.  A tail that fits nowhere whole is cut.

Blocks are packed where their documents lie, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents, with_row

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
#: Attention cost of a token pair against the linear cost of a token: 1 / (6 x hidden width), for a width of 768.
PAIR_COST = 1 / 4608
BLOCK_TOKENS = 1 << 19
TEXTS_AT_ONCE = 200
#: tiktoken gives up on a text with about a million blanks or line ends in a row.
MOST_BLANKS = 100_000
#: How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_FIELDS = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                ("sequence_id", pa.int64()), ("offset", pa.int64())]
PIECE_COLUMNS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_json: str):
    """A tiktoken encoding with the vocabulary of a byte-level BPE tokenizer file.

    It gives the ids that the tokenizers library gives, several times as fast.
    """
    import tiktoken

    # The file writes bytes as printable characters: these as themselves, the others from 256 on in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    file = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def whole_tokenizer(tokenizer_json: str):
    import tokenizers

    return tokenizers.Tokenizer.from_str(tokenizer_json)


def token_ids(text: str, tokenizer_json: str) -> list[int]:
    """The ids of a text, without added special tokens; texts with a very long run of blanks take the slower library."""
    if len(text) > MOST_BLANKS and max(map(len, re.findall(r"\s+", text)), default=0) > MOST_BLANKS:
        return whole_tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids
    return byte_level_encoding(tokenizer_json).encode(text, allowed_special="all")


def place_tails(lengths: np.ndarray, size: int = SEQUENCE_TOKENS, pair_cost: float = PAIR_COST):
    """Places tails of the given lengths: yields (tail, start in the tail, length, sequence, offset)."""
    full, rest = divmod(int(lengths.sum()), size)
    room = np.array([size] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1])
    free, cost = room.copy(), np.zeros(len(room))
    for tail in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[tail])
        while left:
            fits = np.flatnonzero(free >= left)
            fits = fits if len(fits) else np.flatnonzero(free)
            to = fits[np.argmin(cost[fits])]
            length = min(left, int(free[to]))
            yield int(tail), start, length, int(to), int(room[to] - free[to])
            free[to] -= length
            cost[to] += length + pair_cost * length * length
            start, left = start + length, left - length


def pack(docs: DataFrame, tokenizer_json: str, text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    Each document is followed by the separator; a null text counts as empty.
    Returns per piece ``row`` (a struct of the other input columns), ``start``
    in its document, ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    rest = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches):
        sequence = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0

        def packed():
            nonlocal sequence
            pieces, at = [], []
            for n, (_, _, ids) in enumerate(waiting):
                for start in range(0, len(ids) - size + 1, size):
                    pieces.append((start, size, ids[start:start + size].tobytes(), len(ids), sequence, 0))
                    at.append(n)
                    sequence += 1
            last = 0
            for n, start, length, to, offset in place_tails(np.array([len(ids) % size for _, _, ids in waiting]), size):
                ids = waiting[n][2]
                start += len(ids) // size * size
                pieces.append((start, length, ids[start:start + length].tobytes(), len(ids), sequence + to, offset))
                at.append(n)
                last = max(last, to + 1)
            sequence += last
            # The rows of a block come from a few batches; take them batch by batch in the order of the pieces.
            rows = pa.concat_arrays([part.slice(i, 1) for part, i, _ in waiting]).take(pa.array(at, pa.int64()))
            columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*pieces), PIECE_FIELDS)]
            return pa.record_batch([rows, *columns], ["row", *(name for name, _ in PIECE_FIELDS)])

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for i, content in enumerate(part["text"].to_pylist()):
                    ids = np.array([*token_ids(content, tokenizer_json), SEPARATOR], dtype="<u4")
                    waiting.append((part["row"], i, ids))
                    tokens += len(ids)
                    if tokens >= BLOCK_TOKENS:
                        yield packed()
                        waiting, tokens = [], 0
        if waiting:
            yield packed()

    return rest.mapInArrow(run, with_row(rest, PIECE_COLUMNS))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with their ``doc_id`` and token ids."""
    file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    return pack(docs.select("doc_id", "text"), file).select("row.doc_id", *(name for name, _ in PIECE_FIELDS))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of at most 1024 tokens, with a checksum of their ids."""
    return pack_documents(documents(spark, tables_dir), tokenizer_dir).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
