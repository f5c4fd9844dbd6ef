"""What the document queries return for a small folder of tables, column by column, against plain Python."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.test_documents import WORD, made_up_texts, smallest_reachable
from tests.llm.test_likeness import ascii_lower
from tillwave.llm import exact_copies, languages, packing, quality_rules, repeated_passages, simhash, token_counts, toxicity

LONG_RUNS = [" " * 1_200_000, "a" + "\n" * 1_200_000 + "b", "ab" * 300_000, "-=" * 300_000]


@pytest.fixture(scope="module")
def texts():
    return {i * 7 % 101: text for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def tables_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en" if i % 2 else "fr") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 > 0), int(i % 9 == 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows_by_id(df):
    rows = {row.doc_id: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def held_out(doc_id, of, rest):
    return zlib.crc32(str(doc_id).encode()) % of == rest


def test_exact_copies(spark, tables_dir, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    for i, row in rows_by_id(exact_copies.exact_copies(spark, tables_dir)).items():
        group = groups[texts[i] or ""]
        assert tuple(row) == (i, max(group), len(group), i == max(group), hashlib.sha256((texts[i] or "").encode()).hexdigest())


def test_near_copies(spark, tables_dir, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(ascii_lower(text))
        parts = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: tuple(row) for i, row in rows_by_id(simhash.near_copies(spark, tables_dir)).items()} == {
        i: (i, f"{prints[i]:016x}", groups[i]) for i in texts}


def test_repeated_passages(spark, tables_dir, texts):
    first, words = {}, {i: WORD.findall(text or "") for i, text in texts.items()}
    for i, of in words.items():
        for at in range(len(of) - 49):
            first[tuple(of[at:at + 50])] = min(i, first.get(tuple(of[at:at + 50]), i))
    for i, row in rows_by_id(repeated_passages.document_passages(spark, tables_dir)).items():
        gone = {at + k for at in range(len(words[i]) - 49) if first[tuple(words[i][at:at + 50])] < i for k in range(50)}
        kept = " ".join(word for at, word in enumerate(words[i]) if at not in gone)
        assert tuple(row) == (i, len(words[i]), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_token_counts(spark, tables_dir, texts):
    import sentencepiece

    counter = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows_by_id(token_counts.token_counts(spark, tables_dir))
    for i, text in texts.items():
        n = len(counter.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 4096)


def test_packed_documents(spark, tables_dir, texts):
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for i, text in texts.items()}
    placed, ends = Counter(), {}
    for row in packing.packed_documents(spark, tables_dir).collect():
        piece = ids[row.doc_id][row.start:row.start + row.length]
        assert (row.length, row.ids_crc32, row.doc_tokens) == (len(piece), zlib.crc32(piece.tobytes()), len(ids[row.doc_id]))
        placed.update((row.doc_id, at) for at in range(row.start, row.start + row.length))
        ends.setdefault(row.sequence_id, []).append((row.offset, row.offset + row.length))
    assert set(placed.values()) == {1} and len(placed) == sum(map(len, ids.values()))
    for pieces in ends.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [0, *(b for _, b in pieces[:-1])] and pieces[-1][1] <= 1024


def test_very_long_runs_are_packed(spark):
    """Made up: a million blanks or line ends in a row, and long runs without any."""
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for row in packing.pack_documents(spark.createDataFrame(list(enumerate(LONG_RUNS)), "doc_id int, text string")).collect():
        pieces.setdefault(row.doc_id, {})[row.start] = row.ids
    for i, text in enumerate(LONG_RUNS):
        want = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(pieces[i].items())) == want


def test_toxicity_languages_and_quality_flags(spark, tables_dir, texts):
    for i, row in rows_by_id(toxicity.document_toxicity(spark, tables_dir)).items():
        assert (row.held_out, row.predicted) == (held_out(i, 3, 1), int(row.score >= 0.7)) and 0 <= row.score <= 1
    for i, row in rows_by_id(languages.document_languages(spark, tables_dir)).items():
        letters = any(c.isalpha() for c in texts[i] or "")
        assert row.held_out == held_out(i, 4, 2) and 0 <= row.score <= 1
        assert row.lang_pred in ("en", "fr") if letters else row.lang_pred == "und"
    for i, row in rows_by_id(quality_rules.quality_verdicts(spark, tables_dir)).items():
        words = WORD.findall(texts[i] or "")
        assert row.n_words == len(words)
        assert row.base_failed == (len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_stages_keep_columns_of_any_name(spark, tables_dir, texts):
    docs = spark.createDataFrame([(i, text, 1, "u", 0.5) for i, text in texts.items()],
                                 "doc_id long, text string, toxic int, `meta.url` string, score double")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    for kept in (toxicity.without_toxic(docs, labels), exact_copies.without_copies(docs), simhash.without_near_copies(docs),
                 repeated_passages.without_repeated_passages(docs)):
        assert kept.columns == docs.columns
        assert {row["meta.url"] for row in kept.collect()} == {"u"}
    assert packing.pack_documents(docs).count() > 0
