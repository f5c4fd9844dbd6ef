"""The languages of a text, span by span.

Every word gets a score for each language from the letter triples it is made
of; languages that do not use the word's script are ruled out first.  The most
likely sequence of labels is then found by Viterbi's method, where each change
of language costs a fixed penalty, so that one foreign word does not make a
span of its own and a foreign paragraph does.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.folds import bounded_sample_by, held_out
from tillwave.llm.tables import documents
from tillwave.llm.words import WordTable, characters, triple_hash

TRAINING_DOCUMENTS = 20_000
#: A language needs so many documents in the training sample.
LEAST_DOCUMENTS = 3
BUCKETS = 1 << 15
SWITCH_PENALTY = 20.0
#: A script belongs to a language if it makes up this share of the language's letters.
LEAST_SHARE = 0.02
#: Letter triples of a longer word count less, so that no single word decides a text.
MOST_TRIPLES = 12
TEXTS_AT_ONCE = 200
UNKNOWN = "und"

#: First code points of ranges of one script; letters outside the named scripts count as "other".
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x323B0, "other"),
]
SCRIPT_STARTS = [start for start, _ in SCRIPTS]


def script(letter: str) -> str:
    return SCRIPTS[bisect_right(SCRIPT_STARTS, ord(letter)) - 1][1]


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of the letter triples around each letter, and the word that each belongs to."""
    codes, word = characters(words, 1)
    at = np.flatnonzero(codes)
    return triple_hash(codes[at - 1], codes[at], codes[at + 1], BUCKETS), word[at]


def letters_of(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _by_script(words: list[str]) -> dict[str, list[int]]:
    """Places of the words by the script of their first letter."""
    found: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        if word:
            found.setdefault("latin" if word[0] < "\u0370" else script(word[0]), []).append(i)
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    #: By bucket and language, the logarithm of the triple's probability less its mean over the languages.
    scores: np.ndarray
    #: By script, which languages use it.
    users: dict[str, np.ndarray]
    table: WordTable | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word a score for each language, and its number of letters."""
        words = list(map(letters_of, words))
        found, word = triples(words)
        scores = np.stack([np.bincount(word, column[found], len(words)) for column in self.scores.T], axis=1).astype(float)
        letters = np.fromiter(map(len, words), np.int64, len(words))
        scores *= np.minimum(1, MOST_TRIPLES / np.maximum(letters, 1))[:, None]
        for name, mine in _by_script(words).items():
            users = self.users.get(name)
            if users is None:
                scores[mine] = 0
            elif not users.all():
                scores[mine] = np.where(users, scores[mine], scores[mine].min(axis=1, keepdims=True) - SWITCH_PENALTY)
        return np.hstack([scores, letters[:, None]])

    def label(self, texts: list[str]) -> list[tuple[list[tuple[int, int, str]], str, float]]:
        """For each text its spans (first word, word after the last, language), main language and the share of that."""
        if self.table is None:
            self.table = WordTable(self.word_scores)
        return list(map(self._label, self.table.rows([text.lower().split() for text in texts])))

    def _label(self, rows: np.ndarray):
        letters = rows[:, -1]
        if not letters.any():
            return [], UNKNOWN, 0.0
        labels = best_labels(rows[:, :-1].astype(np.float64))
        share = np.bincount(labels, letters, len(self.languages)) / letters.sum(dtype=np.float64)
        starts = np.flatnonzero(np.diff(labels, prepend=-1))
        spans = [(int(a), int(b), self.languages[labels[a]]) for a, b in zip(starts, [*starts[1:], len(rows)])]
        return spans, self.languages[int(share.argmax())], float(min(1.0, share.max()))

    def __getstate__(self):
        return self.__dict__ | {"table": None}


def best_labels(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """For each row of ``scores`` a column, so that their sum less ``penalty`` for each change is largest."""
    best = int(scores.sum(axis=0).argmax())
    ahead = np.cumsum(scores - scores[:, best:best + 1], axis=0)
    lowest = np.minimum(np.minimum.accumulate(ahead, axis=0), 0)
    # No stretch gains enough in another language to pay for half a change: then no sequence with changes is better.
    if (ahead - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    kept, came_from = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(kept)
        switch, leader = top - penalty, kept.index(top)
        came_from.append([k if value >= switch else leader for k, value in enumerate(kept)])
        kept = [(value if value >= switch else switch) + own for value, own in zip(kept, row)]
    label = kept.index(max(kept))
    labels = np.empty(len(scores), np.int64)
    for at in range(len(scores) - 1, -1, -1):
        labels[at] = label
        label = came_from[at][label]
    return labels


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learns every language of ``docs`` (``text``, ``lang``) from about ``most`` documents, chosen by hash.

    Rare languages keep all their documents, so that they are learned in a table of any size.
    """
    def count(batches):
        for batch in batches:
            words, documents_of = {}, Counter()
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                documents_of[lang] += 1
                words.setdefault(lang, Counter()).update(text.lower().split())
            rows = []
            for lang, counts in words.items():
                letters, times = list(map(letters_of, counts)), np.fromiter(counts.values(), np.int64)
                found, word = triples(letters)
                buckets = np.bincount(found, times[word], BUCKETS)
                scripts = {name: int(sum(times[i] * len(letters[i]) for i in mine)) for name, mine in _by_script(letters).items()}
                rows += [(lang, "documents", "", documents_of[lang])]
                rows += [(lang, "script", name, n) for name, n in scripts.items()]
                rows += [(lang, "triple", str(i), int(buckets[i])) for i in np.flatnonzero(buckets)]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "kind", "name", "n"), row)) for row in rows],
                                             pa.schema([("lang", pa.string()), ("kind", pa.string()),
                                                        ("name", pa.string()), ("n", pa.int64())]))

    rows = docs.filter("text IS NOT NULL AND lang IS NOT NULL")
    counted = (bounded_sample_by(rows.select("doc_id", "text", "lang"), "lang", most).select("text", "lang")
               .mapInArrow(count, "lang string, kind string, name string, n long")
               .groupBy("lang", "kind", "name").agg(F.sum("n").alias("n")))
    counts: dict[str, dict] = {}
    for lang, kind, name, n in counted.toLocalIterator():
        counts.setdefault(lang, {}).setdefault(kind, {})[name] = n
    languages = sorted(lang for lang, found in counts.items() if found["documents"][""] >= LEAST_DOCUMENTS and "triple" in found)
    table = np.full((BUCKETS, max(1, len(languages))), 0.5)
    users: dict[str, np.ndarray] = {}
    for k, lang in enumerate(languages):
        for name, n in counts[lang]["triple"].items():
            table[int(name), k] += n
        letters = sum(counts[lang]["script"].values())
        for name, n in counts[lang]["script"].items():
            if n >= LEAST_SHARE * letters:
                users.setdefault(name, np.zeros(len(languages), bool))[k] = True
    logs = np.log(table / table.sum(axis=0))
    return LanguageModel(languages or [UNKNOWN], (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32), users)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``spans``, ``lang_pred`` and ``score`` (the main language's share of the letters) of each whole text.

    Without letters, or for a null text, there are no spans, the language is
    ``und`` and the score 0.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64()), ("lang", pa.string())]))

    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [x for at in range(0, len(texts), TEXTS_AT_ONCE) for x in shared.value.label(texts[at:at + TEXTS_AT_ONCE])]
            spans = pa.array([[dict(zip(("first", "after", "lang"), s)) for s in spans] for spans, _, _ in found], span)
            yield pa.record_batch([batch["doc_id"], spans, pa.array([f[1] for f in found], pa.string()),
                                   pa.array([f[2] for f in found], pa.float64())],
                                  ["doc_id", "spans", "lang_pred", "score"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {ids}, spans array<struct<first: long, after: long, lang: string>>, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document; documents held out from training are marked."""
    docs = documents(spark, tables_dir)
    model = train(docs.filter(~held_out(4, 2)))
    return label_languages(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "spans")
