"""Finding licence notices in documents.

A text is cut into overlapping windows about as long as a notice.  The smallest
of the window's shingle hashes, under many hash functions, are compared with
those of the notices: every function is a band of one row.  A window that holds
80 % of a notice shares a fifth of all shingles with it at least, so one of 32
bands agrees in 99.9 of 100 cases; most texts agree nowhere.  What is found is
then compared shingle by shingle with the notice itself.

Of a notice with fewer than five shingles, 80 % is all of it, so these are found
as exact sequences of words by an Aho-Corasick automaton.  It also holds the names
of licences, which count after words such as "licensed under the".

Licences share much of their wording.  Where notices overlap, the one that most
words of the text agree with stands, and a notice of a GNU licence must name that
licence and version.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.licenses import NOTICES, names, whole_texts
from tillwave.llm.repeated_passages import BASES, Words
from tillwave.llm.tables import documents

SHINGLE_WORDS = 5
CONTAINED = 0.8
BANDS = 32
TEXTS_AT_ONCE = 100

#: Upper case counts as lower case; ASCII signs other than letters and digits separate words.
PLAIN = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
#: A word that no notice has, between two texts.
BREAK = b"\xff"


#: Notices with fewer words are matched exactly.
LEAST_WORDS = SHINGLE_WORDS + math.ceil(1 / (1 - CONTAINED) - 1e-9) - 1

#: A licence's name makes a notice if one of these stands before it, with nothing but ``BETWEEN`` in between.
LEADS = {b"under", b"identifier", b"license", b"licence", b"licensed", b"licenced", b"to", b"by"}
BEFORE_UNDER = {b"licensed", b"licenced", b"released", b"distributed", b"available", b"published", b"provided", b"shared",
                b"redistributed", b"offered", b"issued"}
SUBJECT_TO = {(b"subject", b"to"), (b"governed", b"by"), (b"covered", b"by")}
BETWEEN = {b"the", b"a", b"an", b"terms", b"conditions", b"of", b"and", b"or", b"either", b"both", b"is", b"gnu", b"s"}
GNU = re.compile(rb"(?:gnu )?(?:(lesser|library|affero) )?general public licen[cs]e (?:as published by the free software foundation )?"
                 rb"(?:inc )?(?:either )?(?:version |v ?)(\d)(?: (1))?\b")
GNU_NAMES = {b"": "GPL", b"lesser": "LGPL", b"library": "LGPL", b"affero": "AGPL"}


def names_gnu_license(words: list[bytes], license: str) -> bool:
    """Whether the first GNU licence that the words name, with its version, is this one."""
    found = GNU.search(b" ".join(words))
    return bool(found) and license == f"{GNU_NAMES[found[1] or b'']}-{found[2].decode()}.{(found[3] or b'0').decode()}"


def occurrences(places: np.ndarray, kinds: np.ndarray, least: int, width: int) -> Iterator[tuple[int, int, int]]:
    """(first place, last place, kinds) of separate stretches up to ``width`` long with ``least`` different kinds."""
    places, kinds, open_parts = places.tolist(), kinds.tolist(), [(0, len(places))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start < least:
            continue
        best, low, counts = (0, 0, 0, 0), start, Counter()
        for high in range(start, end):
            counts[kinds[high]] += 1
            while places[high] - places[low] > width or counts[kinds[low]] > 1:
                counts[kinds[low]] -= 1
                if not counts[kinds[low]]:
                    del counts[kinds[low]]
                low += 1
            best = max(best, (len(counts), places[low] - places[high], -low, -high))
        if best[0] >= least:
            low, high = -best[2], -best[3]
            yield places[low], places[high], best[0]
            open_parts += [(start, low), (high + 1, end)]


def without_rivals(found: list[tuple]) -> list[tuple]:
    """Of overlapping (licence, first, after, share, words that agree) those with the most words that agree.

    Overlapping notices of one licence become one.
    """
    kept: list[tuple] = []  # in order of place, none overlaps another
    for license, first, after, share, agree in sorted(set(found), key=lambda notice: (-notice[4], -notice[3], notice)):
        over = slice(bisect_right(kept, first, key=lambda notice: notice[2]), bisect_left(kept, after, key=lambda notice: notice[1]))
        if all(notice[0] == license for notice in kept[over]):
            same = [*kept[over], (license, first, after, share, agree)]
            kept[over] = [(license, min(n[1] for n in same), max(n[2] for n in same), max(n[3] for n in same), max(n[4] for n in same))]
    return kept


@dataclass
class Notices:
    """Notices with their smallest hashes, by the length of the blocks that windows are made of."""

    names: list[str]
    sizes: list[int]
    parts: list[np.ndarray]
    by_block: dict[int, tuple[np.ndarray, np.ndarray]]
    #: By words that are matched exactly, the licence and whether they are a mere name.
    exact: dict[bytes, tuple[str, bool]]
    automaton: object = field(default=None, repr=False)

    @classmethod
    def of(cls, notices: list[tuple[str, str]], known_names: list[tuple[str, str]] = ()) -> Notices:
        split = [(name, text.encode().translate(PLAIN).split()) for name, text in notices]
        exact = {b" ".join(text.encode().translate(PLAIN).split()): (name, True) for name, text in known_names}
        exact |= {b" ".join(words): (name, False) for name, words in split if len(words) < LEAST_WORDS}
        exact |= {words.replace(b"license", b"licence"): value for words, value in exact.items()}
        long = [(name, words) for name, words in split if len(words) >= LEAST_WORDS]
        parts = [np.unique(Words(words).hashes(SHINGLE_WORDS, BASES[0])) for _, words in long]
        smallest = np.array([[(part * factor).min() for factor in FACTORS] for part in parts], np.uint64).reshape(-1, BANDS)
        blocks = np.array([1 << (len(words) - SHINGLE_WORDS).bit_length() for _, words in long], np.int64)
        return cls([name for name, _ in long], [len(words) for _, words in long], parts,
                   {int(b): (np.flatnonzero(blocks == b), smallest[blocks == b]) for b in np.unique(blocks)}, exact)

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def find(self, texts: list[bytes]) -> list[tuple[int, str, int, int, float]]:
        """(text, licence, first word, word after the last, share of the notice's shingles) of every notice found."""
        split = [text.translate(PLAIN).split() for text in texts]
        starts = np.cumsum([0, *(len(words) + 1 for words in split)])
        # Breaks at the end, so that there is a shingle.
        words = [word for part in split for word in (*part, BREAK)] + [BREAK] * SHINGLE_WORDS
        joined = Words(words)
        found: dict[int, list] = {}
        for license, first, after, share, agree in (*self._similar(words, joined, starts), *self._exact(words, joined)):
            text = int(np.searchsorted(starts, first, "right")) - 1
            found.setdefault(text, []).append((license, int(first - starts[text]), int(after - starts[text]), share, agree))
        return [(text, *notice[:4]) for text in sorted(found) for notice in without_rivals(found[text])]

    def _similar(self, words: list[bytes], joined: Words, starts: np.ndarray) -> Iterator[tuple]:
        hashes = joined.hashes(SHINGLE_WORDS, BASES[0])
        candidates = set()
        for factor, band in zip(FACTORS, range(BANDS)):
            blocks, size = hashes * factor, 1
            for block, (which, smallest) in self.by_block.items():
                # Blocks are powers of two: the longer ones are made of the shorter.
                blocks, size = np.minimum.reduceat(blocks, np.arange(0, len(blocks), block // size)), block
                lowest = np.minimum(blocks, np.append(blocks[1:], blocks[-1]))
                for at in np.flatnonzero(np.isin(lowest, smallest[:, band])):
                    candidates.update((int(at) * block, block, int(n)) for n in which[smallest[:, band] == lowest[at]])
        for at, block, notice in sorted(candidates):
            part = self.parts[notice]
            # Two blocks, and a notice's length on either side, so that the notice lies inside whole.
            begin = max(at - block, 0)
            near = hashes[begin:at + 3 * block]
            kinds = np.minimum(np.searchsorted(part, near), len(part) - 1)
            hits = np.flatnonzero(part[kinds] == near)
            # Text by text, so that no stretch reaches from one into the next.
            cuts = np.flatnonzero(np.diff(np.searchsorted(starts, hits + begin, "right"))) + 1
            least = math.ceil(CONTAINED * len(part) - 1e-9)
            for mine in np.split(hits, cuts):
                for first, last, n in occurrences(mine + begin, kinds[mine], least, 2 * self.sizes[notice]):
                    after, license = last + SHINGLE_WORDS, self.names[notice]
                    if "GPL" not in license or names_gnu_license(words[first:after], license):
                        yield license, first, after, n / len(part), n + SHINGLE_WORDS - 1

    def _exact(self, words: list[bytes], joined: Words) -> Iterator[tuple]:
        if self.automaton is None:
            import ahocorasick

            self.automaton = ahocorasick.Automaton()
            for text, (license, is_name) in self.exact.items():
                self.automaton.add_word(f" {text.decode('latin-1')} ", (license, is_name, text.count(b" ") + 1))
            self.automaton.make_automaton()
        ends = set()
        matches = [(end, *value) for end, value in self.automaton.iter(f" {joined.joined.decode('latin-1')} ")] if self.exact else []
        lasts = np.searchsorted(joined.ends, np.array([match[0] for match in matches], np.int64) - 1).tolist()
        for last, (_, license, is_name, size) in zip(lasts, matches):
            first, after = last - size + 1, last + 1
            begin = notice_start(words, first, after, ends) if is_name else first
            if begin is not None:
                ends.add(after)
                yield license, begin, after, 1.0, after - begin


def notice_start(words: list[bytes], first: int, after: int, ends: set[int]) -> int | None:
    """Where the notice starts that a licence's name belongs to, or None if the text only mentions the licence.

    ``ends`` has the words after earlier notices: "and" or "or" may add a name to these.
    """
    at = first - 1
    while at >= 0 and words[at] in BETWEEN:
        if at in ends and words[at] in (b"and", b"or"):
            return first
        at -= 1
    if at >= 0 and words[at] in LEADS:
        if at and (words[at] == b"under" and words[at - 1] in BEFORE_UNDER or (words[at - 1], words[at]) in SUBJECT_TO):
            return at - 1
        if words[at] == b"identifier" and words[at - 1] == b"license":
            return at - 1 - (at > 1 and words[at - 2] == b"spdx")
        called = {b"license", b"licence"} & {*words[first:after], words[after]}
        if words[at] in (b"license", b"licence", b"licensed", b"licenced") or words[at] == b"under" and (
                called or b"terms" in words[at:first]):
            return at
    return first if words[after] in (b"licensed", b"licenced") else None


#: Odd multipliers, one for each band.
FACTORS = np.random.default_rng(1).integers(1 << 63, size=BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id``, ``license``, ``first_word``, ``after_word`` and ``share`` of each notice in the whole texts.

    Words are counted from 0 as separated by anything but letters and digits.
    A null text has no notices, and a document without any gives no row.
    Without ``notices``, all known texts, notices and names of licences are looked for.
    """
    known = Notices.of([*NOTICES, *whole_texts()], names()) if notices is None else Notices.of(notices)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    ids = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = shared.value.find(part["text"].to_pylist())
                text, *rest = zip(*found) if found else ([],) * 5
                yield pa.record_batch([part["doc_id"].take(pa.array(text, pa.int64())), *(
                    pa.array(column, kind) for column, kind in zip(rest, (pa.string(), pa.int64(), pa.int64(), pa.float64())))],
                    ["doc_id", "license", "first_word", "after_word", "share"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {ids}, license string, first_word long, after_word long, share double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return find_notices(documents(spark, tables_dir))
