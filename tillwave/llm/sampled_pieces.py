"""Sampling different segmentations of a text into SentencePiece tokens.

All ways to cut a text into pieces form a lattice, with a weight for each piece.
Whole segmentations are drawn without replacement, each in proportion to its
weight, by perturbing their log-probabilities with Gumbel noise and taking the
largest.  The noise is drawn from the top down: the largest value of a set of
segmentations is drawn at once, and the set is split only where a sample passes
through it.  So the next sample is always found by following the best open set,
as in A* search, and no two are equal.

Each sample comes with the probability that it would be among the samples, for
weighting (Kool et al., "Stochastic beams and where to find them", 2019).
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents

SAMPLES = 2
#: Lattices are built for so many characters of text at once; a longer text is one block.
CHARACTERS_AT_ONCE = 2_000_000
#: Sets with less than this power of e of their parent's chance are never chosen.
NEGLIGIBLE = 60.0
FACTOR = 0x9E3779B97F4A7C15
SPACE = "▁"
PIECE, BEGINNING = 1, 2
#: No piece goes on over a line end or over a space behind another character.
UNIT = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


class Vocabulary:
    """The pieces of a SentencePiece model, to be looked up by hash for many places at once."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if processor.is_byte(i)}
        usable = [i for i in range(len(names)) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        # The model ranks its pieces by frequency; by Zipf's law the frequency falls with the rank.
        usable.sort(key=lambda i: -processor.get_score(i))
        self.longest = max(len(names[i]) for i in usable)
        self.rare = -math.log(2 * len(names))
        self.ascii = np.array([*(self.bytes.get(b, -1) for b in range(128)), -1], np.int32)
        text_of = [name.replace(SPACE, " ").encode() for name in names]
        for byte, i in self.bytes.items():
            text_of[i] = bytes([byte])
        self.text_of = pa.array(text_of, pa.large_binary())
        hashes, beginnings = np.zeros(len(usable), np.uint64), set()
        for row, i in enumerate(usable):
            value = 0
            for code in map(ord, names[i]):
                beginnings.add(value)
                value = (value * FACTOR + code) % (1 << 64)
            hashes[row] = value
        order = np.argsort(hashes)
        self.hash, self.piece = hashes[order], np.array(usable, np.int32)[order]
        self.score = -np.log(np.arange(len(usable)) + 2.0)[order]
        # Most stretches of text are no pieces and begin none; a table of the hashes' last bits tells that at once.
        self.marks = np.zeros(1 << 20, np.uint8)
        self.marks[self._last_bits(hashes)] = PIECE
        self.marks[self._last_bits(np.fromiter(beginnings, np.uint64, len(beginnings)))] |= BEGINNING

    def _last_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes ^ (hashes >> np.uint64(32))) & np.uint64((1 << 20) - 1)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which hashes are pieces, their ids and scores, and which hashes may begin a longer piece."""
        marks = self.marks[self._last_bits(hashes)]
        at = np.flatnonzero(marks & PIECE)
        found = np.minimum(np.searchsorted(self.hash, hashes[at]), len(self.hash) - 1)
        same = self.hash[found] == hashes[at]
        return at[same], self.piece[found[same]], self.score[found[same]], marks >= BEGINNING

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; the space that encoding puts in front is taken away."""
        joined = self.text_of.take(pa.array(ids)).buffers()[2]
        return str(joined or b"", "utf-8", "replace")[1:]


class Lattice:
    """The lattices of some units.

    Every character is a node, with an edge for each piece that starts there.
    An edge has the chance that a segmentation that reaches its node goes on
    with this piece, all that may follow considered.
    """

    def __init__(self, vocabulary: Vocabulary, units: Iterable[str]):
        self.vocabulary = vocabulary
        # In the order of the texts, so that what a text needs lies close together.
        units_ = list(dict.fromkeys(units))
        lengths = np.fromiter(map(len, units_), np.int64, len(units_))
        ends = np.cumsum(lengths)
        self.first = dict(zip(units_, (ends - lengths).tolist()))
        self.codes = np.frombuffer("".join(units_).encode("utf-32-le"), np.uint32)
        left = np.repeat(ends, lengths) - np.arange(len(self.codes))
        node, length, piece, score = self._edges(left)
        by_left = np.argsort(left[node].astype(np.min_scalar_type(left.max())), kind="stable")
        chance = self._chances(node[by_left], length[by_left], score[by_left], left)
        self.chance = np.empty(len(node))
        self.chance[by_left] = chance
        self.node, self.piece = node, piece
        self.next = np.where(left[node] > length, node + length, -1)
        with np.errstate(divide="ignore"):
            self.log = np.log(self.chance)
        self.start = np.append(np.flatnonzero(np.diff(node, prepend=-1)), len(node))
        sums = np.concatenate([[0.0], np.cumsum(self.chance)])
        self.cumulated = sums[1:] - sums[self.start[node]]
        self.cumulated[self.start[1:] - 1] = 2.0  # the last edge takes what rounding leaves

    def _edges(self, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Node, length, piece and score of every edge, by node and then from long to short."""
        at, hashes, found = np.arange(len(left)), np.zeros(len(left), np.uint64), []
        for length in range(1, self.vocabulary.longest + 1):
            hashes = hashes * np.uint64(FACTOR) + self.codes[at + (length - 1)]
            known, piece, score, begins = self.vocabulary.look_up(hashes)
            if length == 1:  # a character that is no piece is written as its bytes
                size = 1 + (self.codes > 0x7F) + (self.codes > 0x7FF) + (self.codes > 0xFFFF)
                pieces, scores = self.vocabulary.ascii[np.minimum(self.codes, 128)], self.vocabulary.rare * size
                pieces[known], scores[known] = piece, score
                known, piece, score = at, pieces, scores
            found.append((at[known], np.full(len(known), length), piece, score))
            on = np.flatnonzero(begins & (left[at] > length))
            at, hashes = at[on], hashes[on]
            if not len(at):
                break
        # Long pieces are the likelier ones, so that a draw seldom looks further than the first.
        found.reverse()
        node, length, piece, score = map(np.concatenate, zip(*found))
        order = np.argsort(node, kind="stable")
        return node[order], length[order], piece[order], score[order]

    @staticmethod
    def _chances(node: np.ndarray, length: np.ndarray, score: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The chance of each edge; edges come by what is left of the unit at their node."""
        mass, chance, rest = np.zeros(len(left) + 1), np.empty(len(node)), left[node]
        bounds = np.flatnonzero(np.diff(rest, prepend=0, append=-1))
        for low, high in zip(bounds.tolist(), bounds[1:].tolist()):
            nodes, after = node[low:high], length[low:high]
            onward = score[low:high] + np.where(after < rest[low], mass[np.minimum(nodes + after, len(left))], 0)
            starts = np.flatnonzero(np.diff(nodes, prepend=-1))
            edges = np.diff(starts, append=high - low)
            top = np.maximum.reduceat(onward, starts)
            onward = np.exp(onward - np.repeat(top, edges))
            total = np.add.reduceat(onward, starts)
            mass[nodes[starts]] = top + np.log(total)
            chance[low:high] = onward / np.repeat(total, edges)
        return chance

    def draw(self, nodes: np.ndarray, random: np.random.Generator) -> np.ndarray:
        edges, value = self.start[nodes], random.random(len(nodes))
        on = np.flatnonzero(self.cumulated[edges] <= value)
        while len(on):
            edges[on] += 1
            on = on[self.cumulated[edges[on]] <= value[on]]
        return edges

    def walk(self, nodes: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Draws a path from each node to the end of its unit; all edges in the order of the text."""
        places, edges, place = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], np.arange(len(nodes), dtype=np.min_scalar_type(len(nodes)))
        while len(nodes):
            edges.append(self.draw(nodes, random))
            places.append(place)
            nodes = self.next[edges[-1]]
            on = np.flatnonzero(nodes >= 0)
            place, nodes = place[on], nodes[on]
        return np.concatenate(edges)[np.argsort(np.concatenate(places), kind="stable")]

    def sample(self, units: list[str], count: int, random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``count`` different segmentations: edges, log-probability and log of the chance to be included."""
        firsts = np.fromiter(map(self.first.__getitem__, units), np.int64, len(units))
        value = -math.log(-math.log(1 - random.random() or 1e-300))
        paths, open_sets = [], []

        def add(edges: np.ndarray, value: float, start: int, taken: list[int]):
            """Keeps a sample and opens the sets of those that leave it at ``start`` or later."""
            before = np.concatenate([[0.0], np.cumsum(self.log[edges])])
            # The sets further on are so improbable that no random number of 53 bits could choose them.
            end = max(start + 1, int(np.searchsorted(-before[:-1], NEGLIGIBLE - before[start])))
            others = 1 - self.chance[edges[start:end]]
            if taken:
                others[0] = 1 - self.chance[[*taken, edges[start]]].sum()
            with np.errstate(divide="ignore"):
                mass = before[start:end] + np.log(np.where(others > 1e-12, others, 0))
                noise = random.standard_exponential(len(mass))
                # The largest value in a set, given that it is below that of the sample it was split from.
                best = mass - np.log(noise + np.exp(mass - value))
            paths.append((edges, float(before[-1])))
            open_sets.append([best, start, taken])

        add(self.walk(firsts, random), value, 0, [])
        while True:
            tops = [best.max(initial=-np.inf) for best, _, _ in open_sets]
            which = int(np.argmax(tops))
            if len(paths) == count or tops[which] == -np.inf:
                limit = tops[which]
                return [(edges, log, _log_included(log - limit)) for edges, log in paths]
            best, start, taken = open_sets[which]
            at = int(best.argmax())
            best[at] = -np.inf
            edges = paths[which][0]
            leave = start + at
            excluded = [*(taken if at == 0 else []), int(edges[leave])]
            node = int(self.node[edges[leave]])
            choice = np.array([e for e in range(*self.start[node:node + 2].tolist()) if e not in excluded])
            sums = np.cumsum(self.chance[choice])
            edge = int(choice[np.searchsorted(sums[:-1], random.random() * sums[-1], "right")])
            onward = int(self.next[edge])
            unit = int((self.next[edges[:leave]] < 0).sum())
            rest = firsts[unit + 1:] if onward < 0 else np.concatenate([[onward], firsts[unit + 1:]])
            add(np.concatenate([edges[:leave], [edge], self.walk(rest, random)]), float(tops[which]), leave, excluded)

    def ids(self, edges: np.ndarray) -> np.ndarray:
        found = self.piece[edges]
        if (found >= 0).all():
            return found.astype("<u4")
        written = zip(found.tolist(), self.codes[self.node[edges]].tolist())
        return np.array([i for piece, code in written for i in (
            [piece] if piece >= 0 else [self.vocabulary.bytes[b] for b in chr(code).encode()])], "<u4")


@functools.lru_cache(maxsize=1)
def vocabulary_of(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _log_included(above: float) -> float:
    """log(1 - exp(-exp(above)))"""
    if above < -30:
        return above
    return math.log(-math.expm1(-math.exp(min(above, 700))))


def sample_segmentations(docs: DataFrame, model: bytes, count: int = SAMPLES) -> DataFrame:
    """Up to ``count`` different segmentations of each whole text.

    The samples of a row depend on its ``doc_id`` and text alone.  Returns ``doc_id``,
    ``sample`` (from 1), ``ids`` (little-endian unsigned 32-bit), ``log_prob``,
    ``log_inclusion`` and ``round_trip``, whether decoding gives the text back.  A null text counts as empty; an empty
    text has one segmentation, without tokens.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            block = np.cumsum(pc.utf8_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64) // CHARACTERS_AT_ONCE
            starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
            for start, after in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, after - start)
                texts = part["text"].to_pylist()
                units = [UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
                lattice = Lattice(vocabulary_of(model), itertools.chain.from_iterable(units))
                rows = []
                for i, (key, text, own) in enumerate(zip(part["doc_id"].to_pylist(), texts, units)):
                    random = np.random.default_rng(zlib.crc32(str(key).encode()))
                    found = lattice.sample(own, count, random) if own else [(np.zeros(0, np.int64), 0.0, 0.0)]
                    for n, (edges, log, included) in enumerate(found, 1):
                        tokens = lattice.ids(edges)
                        rows.append((i, n, tokens.tobytes(), log, included, lattice.vocabulary.decode(tokens) == text))
                i, *columns = zip(*rows)
                kinds = (pa.int32(), pa.binary(), pa.float64(), pa.float64(), pa.bool_())
                yield pa.record_batch([part["doc_id"].take(pa.array(i)), *map(pa.array, columns, kinds)],
                                      ["doc_id", "sample", "ids", "log_prob", "log_inclusion", "round_trip"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {ids}, sample int, ids binary, log_prob double, log_inclusion double, round_trip boolean")


def decoded(ids: str, model: bytes):
    """The text of a column of token ids."""
    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        vocabulary = vocabulary_of(model)
        return column.map(lambda value: vocabulary.decode(np.frombuffer(value, "<u4")))

    return decode(ids)


def document_segmentations(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two segmentations of each document, and whether decoding gives the text back."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return sample_segmentations(documents(spark, tables_dir), model).select(
        "doc_id", "sample", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        "log_prob", "log_inclusion", "round_trip")
