"""Values computed once for each word and looked up for every occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordTable:
    """Rows of numbers by word.  Starts anew once it holds ``most`` words, so its memory is bounded."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most: int = 400_000):
        self.compute, self.most = compute, most
        self.places: dict[str, int] = {}
        self.values = np.zeros((0, 1), np.float32)

    def rows(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text one row per word, in order.  New words are computed together."""
        new = set().union(*texts) - self.places.keys()
        if len(self.places) + len(new) > self.most:
            self.places, new = {}, set().union(*texts)
        if new:
            new = list(new)
            used = len(self.places)
            values = self.compute(new)
            if used + len(new) > len(self.values):
                larger = np.zeros((2 * (used + len(new)), values.shape[1]), np.float32)
                larger[:used] = self.values[:used]
                self.values = larger
            self.values[used:used + len(new)] = values
            self.places.update(zip(new, range(used, used + len(new))))
        return [self.values[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))] for words in texts]


def characters(words: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words with ``gap`` zeros before, between and after them, and the word each belongs to."""
    blank = "\0" * gap
    codes = np.frombuffer((blank + blank.join(words) + blank).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + gap
    return codes.astype(np.uint64), np.concatenate([np.zeros(gap, np.int64), np.repeat(np.arange(len(words)), lengths)])


def triple_hash(first: np.ndarray, second: np.ndarray, third: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each three code points; ``buckets`` is a power of two."""
    mixed = ((first << np.uint64(42)) ^ (second << np.uint64(21)) ^ third) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) & np.uint64(buckets - 1)).astype(np.int64)
