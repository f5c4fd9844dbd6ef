"""The document operators against brute force, on small tables that hold odd rows."""

import itertools
import math
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash

from tillwave.llm import components, exact_copies, folds, languages, license_notices, packing, quality_rules
from tillwave.llm import repeated_passages, sampled_pieces, simhash, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, kept string, `row` int, digest string, content double"


def made_up_texts():
    """Invented texts: random words with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 40, 120, 400]))) for _ in range(60)]
    passage = " ".join(draw.choices(vocabulary, k=70))
    texts += [texts[4]] * 5 + [f"{a}\n{passage} {b}" for a, b in zip(texts[5:15], texts[15:25])]
    texts += [text.replace("a", "A", 1) + " end" for text in texts[:10]]
    return texts + [None, "", " \n\t", "one", "x y  z\x85", "\x1c\x1d a", "<|endoftext|> ▁ a  b\r\n", "Ω" * 3000, "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, text, "en", "x", 1, None, 0.5) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, rows[4][1], None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return [(row.doc_id, row.text or "") for row in docs.select("doc_id", "text").collect()]


def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def smallest_reachable(nodes, linked):
    found = {node: node for node in nodes}

    def top(node):
        while found[node] != node:
            node = found[node]
        return node

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((top(a), top(b)))
            found[b] = a
    return {node: top(node) for node in nodes}


def test_exact_copies(docs, texts):
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(text, []).append(doc_id)
    marked = exact_copies.mark_copies(docs.withColumn("content", exact_copies.digest("text")), "content", "doc_id")
    rows = marked.select("row.doc_id", "row.text", "keep_id", "group_size", "kept").collect()
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[row.text or ""]
        assert (row.keep_id, row.group_size) == (max(i for i in group if i is not None), len(group))
    assert Counter(row.text or "" for row in rows if row.kept) == Counter(dict.fromkeys(groups, 1))
    once = exact_copies.without_copies(docs)
    assert once.columns == docs.columns and once.count() == len(groups)


def test_near_copies(docs, texts):
    prints = {}
    for doc_id, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text))
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    ids = [i for i in prints if i is not None]
    groups = smallest_reachable(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for row in simhash.near_groups(docs).collect():
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        if row.doc_id is not None:
            assert row.component_id == groups[row.doc_id]
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {None, *groups.values()}


@pytest.mark.parametrize("most", [1, 3, 6])
def test_near_links_reach_all_within_the_distance(spark, most):
    draw, prints = random.Random(most), set()
    for _ in range(20):
        value = draw.getrandbits(64)
        for _ in range(15):
            for _ in range(draw.randint(1, most + 1)):
                value ^= 1 << draw.randrange(64)
            prints.add(value)
    prints = dict(enumerate(prints))
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "node long, fingerprint long")
    found = {row.node: row.component for row in components.components(simhash.near_links(rows, most)).collect()}
    want = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= most)
    assert {i: found.get(i, i) for i in prints} == want


def test_a_large_key_is_divided_without_losing_groups(monkeypatch):
    draw, bits = np.random.default_rng(4), set()
    for _ in range(60):
        value = int(draw.integers(1 << 40))  # all share their first 24 bits
        for _ in range(draw.integers(1, 12)):
            bits.add(value)
            for place in draw.integers(0, 40, draw.integers(1, 5)).tolist():
                value ^= 1 << place
    bits = np.array(sorted(bits), np.uint64)
    monkeypatch.setattr(simhash, "COMPARED_AT_ONCE", 8)
    pairs = np.concatenate(simhash.group_links(bits, np.arange(len(bits)), [0, 16, 32, 48, 64], 3)).tolist()
    assert all(int(bits[a] ^ bits[b]).bit_count() <= 3 for a, b in pairs)
    linked = {frozenset(pair) for pair in pairs}

    def within(a, b):  # the chain that starts at this key keeps its budgets
        apart = int(bits[a] ^ bits[b])
        return all((apart >> 64 - 16 * n).bit_count() <= n * 3 // 4 for n in (2, 3, 4))

    want = smallest_reachable(range(len(bits)), within)
    assert smallest_reachable(range(len(bits)), lambda a, b: frozenset((a, b)) in linked) == want


def test_time_for_many_notices_and_for_a_large_key_does_not_grow_with_the_square():
    def seconds(run, n):
        begin = time.process_time()
        run(n)
        return time.process_time() - begin

    def notices(n):
        assert len(license_notices.without_rivals([("MIT", 10 * i, 10 * i + 9, 1.0, 9) for i in range(n)])) == n

    def key(n):
        bits = np.random.default_rng(n).integers(1 << 40, size=n, dtype=np.uint64)
        simhash.group_links(bits, np.arange(n), [0, 16, 32, 48, 64], 3)

    for run, n in ((notices, 5_000), (key, 11_000)):
        assert seconds(run, 4 * n) < 10 * seconds(run, n)


def test_of_overlapping_notices_the_best_stands():
    draw = random.Random(5)
    for _ in range(200):
        found = [(draw.choice("AB"), first, first + draw.randint(1, 12), 1.0, draw.randint(1, 9))
                 for first in draw.choices(range(60), k=draw.randint(0, 15))]
        got = license_notices.without_rivals(found)
        assert all(a[2] <= b[1] for a, b in itertools.pairwise(got))
        if found:
            best = max(found, key=lambda notice: notice[4])
            assert any(n[0] == best[0] or n[4] == best[4] for n in got if n[1] < best[2] and best[1] < n[2])
        for license, first, after, _, _ in found:  # each is part of a notice that stands, or gave way to one
            assert any(n[1] < after and first < n[2] for n in got)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id a", "id - 1 b")
    assert {(row.node, row.component) for row in components.components(links).collect()} == {(i, 0) for i in range(200)}


def test_token_counts_and_their_cache(spark, docs, texts, out_dir):
    import sentencepiece

    counter = sentencepiece.SentencePieceProcessor(model_proto=model())
    want = Counter((i, len(text.encode()), len(counter.encode(text))) for i, text in texts)
    for _ in range(2):
        rows = token_counts.count_tokens(docs, model(), out_dir).select("row.doc_id", "n_bytes", "n_tokens").collect()
        assert Counter(map(tuple, rows)) == want
    stored = spark.read.option("recursiveFileLookup", True).parquet(out_dir)
    assert stored.count() == len({text for _, text in texts})  # the second run adds nothing
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1, "new words"), (-2, "new words")], "doc_id long, text string"))
    rows = token_counts.count_tokens(more, model(), out_dir).select("row.doc_id", "n_bytes", "n_tokens").collect()
    assert Counter(map(tuple, rows)) == want + Counter((i, 9, len(counter.encode("new words"))) for i in (-1, -2))
    stored = spark.read.option("recursiveFileLookup", True).parquet(out_dir)
    assert stored.count() == len({text for _, text in texts}) + 1


def test_packing(docs, texts):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for i, text in texts}
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"])).collect()
    of, sequences = {}, {}
    for row in rows:
        of.setdefault(row.doc_id, {})[row.start] = np.frombuffer(row.ids, "<u4").tolist()
        sequences.setdefault(row.sequence_id, {})[row.offset] = row.length
    assert {i: [x for _, part in sorted(parts.items()) for x in part] for i, parts in of.items()} == want
    for pieces in sequences.values():
        assert [0, *itertools.accumulate(n for _, n in sorted(pieces.items()))][:-1] == sorted(pieces)
        assert sum(pieces.values()).bit_count() == 1 and sum(pieces.values()) <= 1024  # full or a power of two: no padding


def test_repeated_passages(docs, texts):
    first = {}
    for i, text in texts:
        words = WORD.findall(text)
        for at in range(len(words) - 49):
            if i is not None:
                window = tuple(words[at:at + 50])
                first[window] = min(i, first.get(window, i))
    for row in repeated_passages.keep_first_passages(docs.join(docs.groupBy("doc_id").count(), "doc_id", "left")).select(
            "row.doc_id", "n_words", "n_removed", "kept_text").collect():
        words = WORD.findall(dict(texts)[row.doc_id])
        gone = {at + k for at in range(len(words) - 49) for k in range(50)
                if row.doc_id is not None and first[tuple(words[at:at + 50])] < row.doc_id}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(word for at, word in enumerate(words) if at not in gone)
    assert repeated_passages.without_repeated_passages(docs).columns == docs.columns


def test_repeated_passages_where_two_texts_share_an_id(spark):
    copy, shared, own = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, copy), (2, shared), (5, copy), (5, f"{shared} {own}"), (9, f"x {own}")]
    found = repeated_passages.keep_first_passages(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted((row.doc_id, row.kept_text) for row in found.select("row.doc_id", "kept_text").collect()) == [
        (1, copy), (2, shared), (5, ""), (5, own), (9, "x")]


def test_quality_counts_and_risk(docs, texts):
    for row in quality_rules.with_counts(docs).collect():
        text = dict(texts)[row.doc_id]
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) for k in range(5) if windows[tuple(words[i:i + 5])] > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    for good, exceed in [(100, 0), (299, 0), (600, 1), (600, 2), (5000, 30)]:
        chance = sum(math.comb(good, k) * 0.01 ** k * 0.99 ** (good - k) for k in range(exceed + 1))
        assert quality_rules.risk_shown(exceed, good, 0.01, 0.05) == (chance <= 0.05)
    assert quality_rules.cutoff({0: 20}, 0.01, 0.05) == quality_rules.STEPS  # too few to reject anything


def test_all_quality_rules_together_keep_the_risk(spark):
    # Of 20,000 good texts of 100 words, each rule finds another 0.7 % with a high ratio.
    high = {0: "n_symbols", 1: "n_dup_lines", 2: "n_repeat_words", 3: "n_upper", 4: "n_exclamations"}
    plain = {"n_words": 100, "word_chars": 100, "n_lines": 100} | dict.fromkeys(high.values(), 0)
    rows = [{"doc_id": i} | plain | ({high[i % 1000 // 7]: 40} if i % 1000 < 35 else {}) for i in range(20_000)]
    rows += [{"doc_id": -1} | plain | {"n_symbols": 90}]
    counts = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{name} long" for name in quality_rules.COUNTS))
    labels = counts.filter("doc_id >= 0").selectExpr("doc_id", "1 AS quality")
    rejected = counts.filter(quality_rules.exceeds_cutoff(quality_rules.learn_cutoffs(counts, labels)))
    found = {row.doc_id for row in rejected.select("doc_id").collect()}
    assert -1 in found and len(found) - 1 <= 0.01 * 20_000


def test_length_classes_with_few_good_texts_are_tested_together(spark):
    assert quality_rules.merged_classes({2: 100, 3: 2000, 4: 300, 5: 2000, 7: 10}, 0.01, 0.05) == [[0, 1, 2, 3], [4, 5, 6, 7]]
    assert quality_rules.merged_classes({3: 5}, 0.01, 0.05) == [list(range(8))]
    plain = dict.fromkeys(quality_rules.COUNTS, 0) | {"word_chars": 100, "n_lines": 100}
    rows = [{"doc_id": i} | plain | {"n_words": 4 ** (i % 4 + 1)} for i in range(600)] + [{"doc_id": -1} | plain | {"n_words": 9000, "n_symbols": 90}]
    counts = spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{name} long" for name in quality_rules.COUNTS))
    cutoffs = quality_rules.learn_cutoffs(counts, counts.filter("doc_id >= 0").selectExpr("doc_id", "1 AS quality"))
    assert [row.doc_id for row in counts.filter(quality_rules.exceeds_cutoff(cutoffs)).collect()] == [-1]


def test_languages_of_mixed_text(spark):
    draw = random.Random(5)
    words = {"aa": "the house with them thing that".split(), "bb": "der auch nicht und schule".split(), "cc": "дом это время".split()}
    text = lambda lang, n=40: " ".join(draw.choices(words[lang], k=n))
    rows = [(i, text(lang), lang) for i, lang in enumerate([*words] * 8)] + [(90, None, "aa"), (91, "12 !", "bb"), (92, "x", None)]
    trained = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [text("aa"), text("aa", 30) + " " + text("bb", 50), text("cc").upper(), None, "", "42"]
    found = languages.label_languages(spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string"), trained)
    found = {row.doc_id: row for row in found.collect()}
    assert [found[i].lang_pred for i in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert [tuple(span) for span in found[1].spans] == [(0, 30, "aa"), (30, 80, "bb")]


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rows = [(i, "дом это время" if i % 400 == 0 else "the house with them" if i % 2 else "der auch nicht und",
             "cc" if i % 400 == 0 else "aa" if i % 2 else "bb") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert languages.train(docs, 300).languages == ["aa", "bb", "cc"]
    kept = Counter(row.lang for row in folds.bounded_sample_by(docs, "lang", 300).collect())
    assert kept["cc"] == 10 and 200 < kept.total() < 400


def test_best_labels_equal_the_best_of_all_sequences():
    draw = np.random.default_rng(2)
    for _ in range(40):
        scores = draw.normal(size=(7, 3)) * 3

        def value(labels):
            return scores[np.arange(7), list(labels)].sum() - 4 * np.count_nonzero(np.diff(labels))

        best = max(itertools.product(range(3), repeat=7), key=value)
        assert value(languages.best_labels(scores, 4)) == pytest.approx(value(best))


def test_toxicity_on_held_out_texts(spark):
    """Insults are invented words; some are written with a character put in."""
    draw = random.Random(8)
    plain = ["".join(draw.choices(["ta", "lo", "mi", "ren", "sa", "ko"], k=draw.randint(1, 4))) for _ in range(300)]
    insults = ["grumblox", "zwackfip", "plotzhurg"]

    def text(toxic):
        words = draw.choices(plain, k=80)
        for at in draw.sample(range(80), 4 * toxic):
            words[at] = draw.choice(insults)
        return ". ".join(" ".join(words[i:i + 8]) for i in range(0, 80, 8))

    rows = [(i, text(i % 3 == 0)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    trained = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert (trained.score([text(True) for _ in range(20)]) >= 0.7).mean() >= 0.9
    assert (trained.score([text(False) for _ in range(20)]) < 0.7).all()
    assert trained.margins(["grum-blox"])[0] > max(trained.margins(plain))
    asked = spark.createDataFrame([(1, None, 2), (2, "", 3)], "doc_id int, text string, score int")
    assert [row.score for row in toxicity.score_toxicity(asked, trained).collect()] == [0, 0]


def test_license_notices(spark):
    draw = random.Random(4)
    filler = ["".join(draw.choices("abcdef", k=5)) for _ in range(100)]
    rows, want = [(99, None), (98, "")], set()
    for i, (name, notice) in enumerate(license_notices.NOTICES):
        before = draw.choices(filler, k=draw.randint(0, 300))
        rows.append((i, " ".join([*before, notice.upper(), *draw.choices(filler, k=50)])))
        want.add((i, name, len(before)))
    found = license_notices.find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(row.doc_id, row.license, row.first_word) for row in found} >= want
    assert {row.doc_id for row in found} == set(range(len(license_notices.NOTICES)))


def test_license_notices_in_usual_wordings(spark):
    wordings = {
        "Licensed under the MIT License": ["MIT"], "licensed under the Apache License 2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: BSD-2-Clause": ["BSD-2-Clause"], "All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "Available under MIT or Apache-2.0": ["Apache-2.0", "MIT"], "subject to the terms of the Mozilla Public License": ["MPL-2.0"],
        "We compared the MIT License with others": [], "a study provided by MIT": [], "all rights were reserved": []}
    rows = [(i, f"before it {text} after it") for i, text in enumerate(wordings)]
    found = license_notices.find_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [sorted({row.license for row in found if row.doc_id == i}) for i in range(len(rows))] == list(wordings.values())


def test_license_notices_tell_licenses_apart(spark):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
              "License as published by the Free Software Foundation; either version {} of the License, or any later version.")
    kinds = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"),
             "AGPL-3.0": ("Affero ", "3")}
    texts = {name: header.format(*kind) for name, kind in kinds.items()} | dict(license_notices.whole_texts())
    texts |= {name: text for name, text in license_notices.NOTICES if name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD")}
    rows = [*texts.items(), ("first", header.format("", "1")), ("both", header.format("", "2") + header.format("Lesser ", "3"))]
    found = license_notices.find_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((row.doc_id, row.license) for row in found) == sorted(
        [(name, name) for name in texts] + [("first", "GPL-1.0-or-later"), ("both", "GPL-2.0"), ("both", "LGPL-3.0")])


def test_segmentations_are_drawn_by_weight_without_replacement(docs):
    vocabulary = sampled_pieces.Vocabulary(model())
    units = sampled_pieces.UNIT.findall("▁an▁it")
    lattice = sampled_pieces.Lattice(vocabulary, set(units))
    every = lattice.sample(units, 1000, np.random.default_rng(0))
    chance = {tuple(lattice.ids(edges)): math.exp(log) for edges, log, _ in every}
    assert len(chance) == len(every) and sum(chance.values()) == pytest.approx(1)
    draw, second = np.random.default_rng(1), Counter()
    for _ in range(3000):
        second[tuple(lattice.ids(lattice.sample(units, 2, draw)[1][0]))] += 1
    for ids, p in chance.items():
        want = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)
        assert second[ids] / 3000 == pytest.approx(want, abs=0.04)
    rows = sampled_pieces.sample_segmentations(docs.filter("doc_id IS NOT NULL AND text NOT LIKE '%▁%'"), model()).collect()
    assert all(row.round_trip for row in rows)
    assert any(not row.ids for row in rows)  # the empty text


def test_empty_tables(spark, docs, out_dir):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert exact_copies.without_copies(none).count() == simhash.without_near_copies(none).count() == 0
    assert repeated_passages.without_repeated_passages(none).count() == packing.pack_documents(none).count() == 0
    assert token_counts.count_tokens(none, model(), out_dir).count() == license_notices.find_notices(none).count() == 0
    assert toxicity.without_toxic(none, labels).count() == sampled_pieces.sample_segmentations(none, model()).count() == 0
    assert languages.label_languages(none, languages.train(none)).count() == 0
    assert quality_rules.learn_cutoffs(quality_rules.with_counts(none), labels) == {}
