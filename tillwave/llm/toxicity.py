"""Toxic texts by a string-kernel support vector machine.

Two words are alike if they share many subsequences of letters; letters between
them are allowed and lower the weight, so an insult with characters put in, left
out or spelled out over several words stays close to the plain form.

The machine is trained on labelled sentences.  Labels are given for documents:
a sentence that stands in a clean document is clean, and of the others those
with a letter group that is far too frequent there to be chance are toxic.  It
learns the words that represent these sentences, among the clean ones above all
those that it would take for toxic.  A document is then scored by its most toxic
words and their number, given its length.

The kernel is approximated with landmark words (Nystroem's method).  As the
kernel is a product of subsequence weights, landmarks and machine fold into one
weight per subsequence, and a word is scored by a few lookups.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.folds import bounded_sample, held_out
from tillwave.llm.tables import documents, written
from tillwave.llm.words import WordTable, characters, triple_hash

BUCKETS = 1 << 16
SPAN = 5
GAP_WEIGHT = 0.6
LANDMARKS = 300
PENALTY = 2e-4
TRAINING_DOCUMENTS = 4_000
TRAINING_WORDS = 3_000
#: Letter groups: four letters in a row, and the first letters of a word.
CLUE_LETTERS = 4
PREFIXES = (5, 6, 7, 8)
MOST_CLUES = 20_000
#: Logarithm of the likelihood ratio from which a letter group marks a sentence as toxic; chance gives e**-9 of them.
LEAST_CLUE = 9.0
THRESHOLD = 0.7
#: Texts of fewer distinct words count as this long.
SHORT_TEXT = 50
TEXTS_AT_ONCE = 200
SENTENCE_END = r"[.!?]+\s+|\n"
SPELLED_OUT = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_~/\\"


def words_of(text: str) -> list[str]:
    """Lower-case words; letters that stand alone in a row are read as one word."""
    text = SPELLED_OUT.sub(lambda found: found[0].replace(" ", ""), text.lower())
    return text.split()


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of three letters within ``SPAN`` letters: hash bucket, weight and word of each.

    The weights of a word are scaled by their length as a vector.
    """
    codes, word = characters([f"^{w.strip(EDGES)}$" for w in words], SPAN)
    at = np.flatnonzero(codes)
    found = []
    for second, third in combinations(range(1, SPAN), 2):
        here = at[codes[at + third] > 0]
        found.append((triple_hash(codes[here], codes[here + second], codes[here + third], BUCKETS),
                      np.full(len(here), GAP_WEIGHT ** (third - 2)), word[here]))
    bucket, weight, of = map(np.concatenate, zip(*found))
    norm = np.sqrt(np.bincount(of, weight ** 2, len(words)))
    return bucket, weight / norm[of], of


@dataclass
class ToxicityModel:
    #: The weight of each subsequence by hash bucket, and the constant.
    weights: np.ndarray
    constant: float
    #: Turns the evidence of a document into its score.
    calibration: np.ndarray | None = None
    table: WordTable | None = field(default=None, repr=False)

    def margins(self, words: list[str]) -> np.ndarray:
        """Above 0 for words on the toxic side."""
        bucket, weight, of = subsequences(words)
        return self.constant + np.bincount(of, weight * self.weights[bucket], len(words))

    def evidence(self, texts: list[str]) -> np.ndarray:
        """For each text the margins of its three most toxic words, how many are toxic, and its number of words."""
        if self.table is None:
            self.table = WordTable(lambda words: self.margins(words)[:, None])
        words = [sorted(set(words_of(text))) for text in texts]
        found = []
        for rows in self.table.rows(words):
            margins = np.clip(np.append(rows[:, 0], [-2, -2, -2]), -2, 1)
            top = np.sort(np.partition(margins, -3)[-3:])[::-1]
            found.append([*top, np.log1p((margins > 0).sum()), np.log1p(max(len(rows), SHORT_TEXT)), 1])
        return np.array(found).reshape(-1, 6)

    def score(self, texts: list[str]) -> np.ndarray:
        """Between 0 and 1 for each text; 0 without words."""
        if self.calibration is None:
            return np.zeros(len(texts))
        blank = np.array([not text.strip() for text in texts], bool)
        return np.where(blank, 0, 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.calibration, -500, 500))))

    def __getstate__(self):
        return self.__dict__ | {"table": None}


def clues(word: str) -> set[str]:
    """The letter groups of a word."""
    word = f"^{word}$"
    return {word[i:i + CLUE_LETTERS] for i in range(max(1, len(word) - CLUE_LETTERS + 1))} | {
        word[:n] for n in PREFIXES if len(word) > n}


def fit(toxic: dict[str, float], clean: dict[str, float], landmarks: int = LANDMARKS, penalty: float = PENALTY) -> ToxicityModel:
    """Trains the machine on weighted words; the first of each class serve as landmarks."""
    words = [*toxic, *clean]
    labels = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    importance = np.array([n / (2 * sum(part.values())) for part in (toxic, clean) for n in part.values()])
    marks = [*list(toxic)[:landmarks * 2 // 3], *list(clean)[:landmarks // 3]]
    bucket, weight, of = subsequences(marks)
    of_marks = np.zeros((BUCKETS, len(marks)), np.float32)
    np.add.at(of_marks, (bucket, of), weight)
    kernel = np.zeros((len(words), len(marks)))
    for at in range(0, len(words), 500):
        bucket, weight, of = subsequences(words[at:at + 500])
        np.add.at(kernel[at:at + 500], of, of_marks[bucket] * weight[:, None])
    values, axes = np.linalg.eigh((of_marks.T @ of_marks).astype(np.float64))
    usable = values > 1e-4
    root = axes[:, usable] / np.sqrt(values[usable])
    inputs = np.hstack([kernel @ root, np.ones((len(words), 1))])
    # Squared hinge loss by Newton's method: solve for the rows inside the margin until they stay the same.
    solution, inside = np.zeros(inputs.shape[1]), np.ones(len(labels), bool)
    ridge = penalty * np.eye(inputs.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(50):
        part = inputs[inside] * importance[inside, None]
        solution = np.linalg.solve(part.T @ inputs[inside] + ridge, part.T @ labels[inside])
        now = labels * (inputs @ solution) < 1
        if (now == inside).all():
            break
        inside = now
    return ToxicityModel((of_marks @ (root @ solution[:-1])).astype(np.float32), float(solution[-1]))


def logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """The weights of a logistic regression."""
    found = np.zeros(inputs.shape[1])
    for _ in range(40):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(found))
        found += np.linalg.solve(curve, inputs.T @ (labels - chance) - ridge * found)
    return found


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learns from about ``most`` toxic and twice as many clean documents at most, chosen by hash.

    At most ``MOST_CLUES`` letter groups, a few times ``TRAINING_WORDS`` words
    and six numbers for each of these documents reach the driver.  Without
    documents of both kinds every text scores 0.
    """
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = bounded_sample(marked.filter("toxic = 1"), most).unionByName(bounded_sample(marked.filter("toxic = 0"), 2 * most))
    texts = written(docs.select("doc_id", "text").filter("text IS NOT NULL").join(sample, "doc_id").select("text", "toxic"), "labelled-texts")
    words = written(_sentence_words(texts), "sentence-words")
    toxic, clean = words.agg(F.sum("toxic"), F.sum("clean")).first()
    unusable = ToxicityModel(np.zeros(BUCKETS, np.float32), -1.0)
    if not toxic or not clean:
        return unusable
    share = toxic / (toxic + clean)
    clue = _clues(words, share)

    @F.pandas_udf("double")
    def strength(column: pd.Series) -> pd.Series:
        return column.map(lambda word: max(clue.get(group, 0.0) for group in clues(word))).astype("float64")

    def first(rows: DataFrame, by: str, n: str, most: int) -> dict[str, float]:
        return {row.word: row[n] for row in rows.orderBy(F.desc(by), "word").limit(most).select("word", n).collect()}

    ranked = written(words.withColumn("strength", strength("word")), "ranked-words")
    in_clean = ranked.filter("clean > 0").withColumn("root", F.sqrt("clean"))
    insults = first(ranked.filter((F.col("strength") >= LEAST_CLUE) & (F.col("toxic") > 2 * share * (F.col("toxic") + F.col("clean")))),
                    "toxic", "toxic", TRAINING_WORDS)
    if not insults:
        return unusable
    others = first(in_clean, "clean", "root", TRAINING_WORDS // 2) | first(in_clean, "strength", "root", TRAINING_WORDS)
    model = fit(insults, others)

    @F.pandas_udf("double")
    def margin(column: pd.Series) -> pd.Series:
        return pd.Series(model.margins(list(column)))

    mistaken = first(in_clean.withColumn("margin", margin("word")), "margin", "root", TRAINING_WORDS)
    final = fit(insults, others | mistaken)

    def evidence(batches):
        for batch in batches:
            found = final.evidence(batch["text"].to_pylist())
            yield pa.record_batch([batch["toxic"], pa.array(found.tolist(), pa.list_(pa.float64()))], ["toxic", "evidence"])

    rows = texts.mapInArrow(evidence, "toxic int, evidence array<double>").collect()
    final.calibration = logistic(np.array([row.evidence for row in rows]), np.array([row.toxic for row in rows], np.float64))
    return final


def _sentence_words(texts: DataFrame) -> DataFrame:
    """``word`` and the number of ``toxic`` and ``clean`` sentences it stands in.  Repeated sentences count once."""
    def count(batches):
        for batch in batches:
            found: dict[str, list[int]] = {}
            for sentence, toxic in zip(batch["sentence"].to_pylist(), batch["toxic"].to_pylist()):
                for word in {word.strip(EDGES) for word in words_of(sentence)}:
                    found.setdefault(word, [0, 0])[toxic] += 1
            yield _counts("word", found)

    sentences = texts.select(F.explode(F.split("text", SENTENCE_END)).alias("sentence"), "toxic")
    return (sentences.groupBy("sentence").agg(F.min("toxic").alias("toxic"))
            .mapInArrow(count, "word string, clean long, toxic long").filter("word <> ''")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _clues(words: DataFrame, share: float) -> dict[str, float]:
    """Letter groups that stand in toxic sentences more often than their ``share``, with the likelihood ratio of that."""
    def count(batches):
        for batch in batches:
            found: dict[str, list[int]] = {}
            for word, clean, toxic in zip(*(batch[name].to_pylist() for name in ("word", "clean", "toxic"))):
                for clue in clues(word):
                    counts = found.setdefault(clue, [0, 0])
                    counts[0] += clean
                    counts[1] += toxic
            yield _counts("clue", found)

    toxic, clean, seen = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    ratio = toxic * F.log(toxic / (seen * share)) + F.when(clean > 0, clean * F.log(clean / (seen * (1 - share)))).otherwise(0)
    found = (words.mapInArrow(count, "clue string, clean long, toxic long").groupBy("clue")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .filter((toxic > 1) & (toxic > 4 * share * seen) if share < 0.2 else (toxic > 1) & (clean == 0))
             .select("clue", ratio.alias("strength")).orderBy(F.desc("strength"), "clue").limit(MOST_CLUES))
    return {row.clue: row.strength for row in found.collect()}


def _counts(name: str, found: dict[str, list[int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(found), pa.string()),
                            *(pa.array([counts[k] for counts in found.values()], pa.int64()) for k in (0, 1))],
                           [name, "clean", "toxic"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``row`` (a struct of the input columns) and ``score`` for each whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.score(list(texts[at:at + TEXTS_AT_ONCE]))
                                         for at in range(0, max(1, len(texts)), TEXTS_AT_ONCE)]))

    return docs.select(F.struct("*").alias("row"), score(F.coalesce("text", F.lit(""))).alias("score"))


def _trained(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train(docs.filter(~held_out(3, 1)), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of each document; documents held out from training are marked."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = _trained(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "row.doc_id", held_out(3, 1, "row.doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score ``THRESHOLD`` or more."""
    scored = score_toxicity(docs, _trained(docs, labels))
    return scored.filter(F.col("score") < THRESHOLD).select(*[F.col("row").getField(name).alias(name) for name in docs.columns])
