"""Near-duplicates, collocations and importance resampling: what the queries return for a small folder of tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tillwave.llm import collocations, importance, minhash
from tests.llm.test_documents import WORD, smallest_reachable

SCHEMA = "doc_id long, text string, lang string, source string, score double, rank int, node long"


def made_up_rows():
    """Invented texts: copies with more and more words changed, a family of near copies, frequent phrases and odd rows."""
    draw = random.Random(12)
    vocabulary = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 7))) for _ in range(300)]
    frequent = "of the old town hall in our city".split()

    def text(n):
        words = []
        while len(words) < n:
            words += frequent[(at := draw.randrange(7)):at + draw.randint(1, 4)] if draw.random() < 0.5 else draw.choices(vocabulary, k=2)
            words[-1] += draw.choice(["", "", "", ".", ", ", "\n", "\x85"])
        return " ".join(words)

    def changed(words, share):
        return " ".join(draw.choice(vocabulary) if draw.random() < share else word for word in words.split(" "))

    texts = [text(draw.choice([2, 30, 90, 300])) for _ in range(80)]
    for base in texts[:12]:
        texts += [changed(base, share) for share in (0.01, 0.03, 0.05, 0.08)]
    family = text(120)
    texts += [changed(family, draw.choice([0.01, 0.02, 0.04])) for _ in range(60)] + [family] * 4
    texts += [family.upper(), None, None, "", " \t", "one", "ONE", "one two", "x\x1cy \x00 z", "a " * 3000, "Ω" * 2000, ". . ."]
    rows = [(i * 7 % 1009 + 1, text, draw.choice(["en", "fr", None]), None, 0.5, 1, i) for i, text in enumerate(texts)]
    return rows + [rows[0], rows[-3]]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def tables_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    target = [(1, "the town hall of our old city"), (2, None), (2, "the old, OLD town")]
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ascii_lower(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def test_similar_documents(spark, tables_dir, rows, monkeypatch):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(ascii_lower(text))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    def linked(a, b):
        a, b = sets[a], sets[b]
        return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)

    groups = smallest_reachable(list(sets), linked)
    want = Counter((doc_id, len(sets[doc_id]), groups[doc_id], groups[doc_id] == doc_id) for doc_id, *_ in rows)
    assert len(set(groups.values())) < len(groups) - 60
    assert Counter(map(tuple, minhash.similar_documents(spark, tables_dir).collect())) == want
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 9)  # groups dealt over many blocks give the same
    assert Counter(map(tuple, minhash.similar_documents(spark, tables_dir).collect())) == want


def test_signature_keys_find_all_within_the_distance():
    draw = np.random.default_rng(4)
    kept = minhash.kept_components()
    for _ in range(300):
        errors = set(draw.choice(minhash.SIGNATURE, minhash.MOST_APART, replace=False).tolist())
        assert any(errors.isdisjoint(components) for components in kept)
    rows = draw.integers(0, 1 << 16, (2, minhash.SIGNATURE)).astype("<u2")
    rows[1, :20] = rows[0, :20]
    keys = minhash.signature_keys(rows)
    assert {i for i, components in enumerate(kept) if max(components) < 20} == set(np.flatnonzero(keys[0] == keys[1]).tolist())


def test_near_duplicates_without_ids_or_rows(spark):
    text = "a b c d e f"
    found = minhash.similar_groups(spark.createDataFrame([(None, text), (5, text), (3, text), (None, "z"), (None, None)], "doc_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(3, 3, 3, True), (5, 3, 3, False), (None, 3, 3, True), (None, 1, None, True), (None, 0, None, True)], key=str)
    assert minhash.similar_groups(found.limit(0).selectExpr("doc_id", "'' AS text")).count() == 0


def best_collocations(rows, least, best):
    """Plain Python over all phrases, with fractions for the scores."""
    times, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                times[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, of in times.items():
        candidates = {phrase: a for phrase, a in of.items() if len(phrase) > 1 and a >= least}
        inside = {longer[i:i + size] for longer, f in candidates.items() for size in range(2, len(longer)) for i in range(len(longer) - size + 1)
                  if 100 * f >= 80 * of[longer[i:i + size]]}
        scored = []
        for phrase, a in candidates.items():
            cuts = [(math.floor(Fraction(2000000 * a, of[phrase[:k]] + of[phrase[k:]])), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("least, best", [(30, 2000), (3, 40), (2, 2000)])
def test_collocations(spark, tables_dir, rows, least, best):
    want = best_collocations(rows, least, best)
    assert len(want) > 20
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    assert sorted(map(tuple, collocations.collocations(docs, least, best).collect())) == sorted(want)
    if least == collocations.LEAST_TIMES:
        assert sorted(map(tuple, collocations.document_collocations(spark, tables_dir).collect())) == sorted(want)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_only_phrases_with_frequent_parts_are_counted_whole(spark):
    # Every pair occurs four times, "a b c" three times, and "b c d" and "a b c d" once.
    docs = spark.createDataFrame([(None, text) for text in ["a b c d", "a b c", "a b c", "a b", "b c", "c d", "c d", "c d", "b. c", None, ""]],
                                 "lang string, text string")
    single = collocations.word_counts(docs).filter("phrase <> ''")
    counted = collocations.phrase_counts(docs, collocations.frequent_tables(docs, single, 3))
    assert sorted(map(tuple, counted.collect())) == [("und", "a b", 4), ("und", "a b c", 3), ("und", "b c", 4), ("und", "c d", 4)]


def test_drawn_documents(spark, tables_dir, rows):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def bucket(word):
        return zlib.crc32(word.encode()) % 10000

    source = Counter(bucket(word) for _, text, *_ in rows for word in words_of(text))
    target = Counter(map(bucket, "the town hall of our old city the old old town".split()))
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + 10000) / ((source[b] + 1) * (target.total() + 10000))))
    want = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        weight = sum(gain(bucket(word)) for word in words) // len(words) if words else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        want.append((doc_id, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((row for row in want if row[1] >= 20), key=lambda row: (-row[3], row[0]))
    drawn = {row[0]: rank for rank, row in enumerate(long[:10 * len(long) // 100], 1)}
    assert len(drawn) > 5
    found = importance.drawn_documents(spark, tables_dir)
    assert Counter(map(tuple, found.collect())) == Counter((*row, drawn.get(row[0])) for row in want)
    none = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    assert importance.resample(none, none.select("text")).count() == 0


def test_runs_of_words_carry_their_checksum_on():
    n, found = importance.features("Ab é-c,D 4".encode(), 3)
    assert n == 5
    assert found == [zlib.crc32(run.encode()) for run in "ab|é|c|d|4|ab é|é c|c d|d 4|ab é c|é c d|c d 4".split("|")]
