"""Token counts behind a cache of digests.

A count is stored under the digest of the text and the digest of the tokenizer
file.  Texts are looked up by digest, each missing text is encoded once
however many documents hold it, and its count is appended to the cache, so a
later run over a grown table encodes only what is new.
"""

from __future__ import annotations

import functools
import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwave.llm.tables import documents, new_folder, written

CACHE_SCHEMA = "digest binary, n_tokens long"
CONTEXT_TOKENS = 4096
TEXTS_AT_ONCE = 500


@functools.lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def count_tokens(docs: DataFrame, model: bytes, cache_dir: str, text: str = "text") -> DataFrame:
    """The tokens of each whole text by a SentencePiece model, without begin or end tokens.

    ``cache_dir`` keeps the counts between runs, one folder per tokenizer
    version.  Returns ``row`` (a struct of the input columns), ``n_bytes`` (of
    the text in UTF-8) and ``n_tokens``; a null text counts as empty.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/{hashlib.sha256(model).hexdigest()}"
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)

    def encode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = _processor(model).encode(part["text"].to_pylist(), num_threads=1)
                yield pa.record_batch([part["digest"], pa.array(map(len, ids), pa.int64())], ["digest", "n_tokens"])

    texts = docs.select(digest.alias("digest"), content.alias("text"))
    if not stored.isEmpty():
        # Digests alone are looked up, so that of the texts only new ones are shuffled.
        missing = written(texts.select("digest").distinct().join(stored, "digest", "left_anti"), "missing-digests")
        texts = texts.join(missing, "digest", "left_semi")
    # Equal texts meet within each map task first, so a text that fills a third of the table is sent a few times only.
    distinct = texts.groupBy("digest").agg(F.first("text").alias("text"))
    distinct.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    # Two runs at a time may both have stored a text.  Written, so that the join can split a text that fills many rows.
    counts = written(spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
                     .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "counts")
    keyed = docs.select(F.struct("*").alias("row"), digest.alias("digest"), F.octet_length(content).cast("long").alias("n_bytes"))
    return keyed.join(counts, "digest").select("row", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                 cache_dir: str | None = None) -> DataFrame:
    """Tokens and bytes of each document, and whether it exceeds a context of 4096 tokens.

    Without ``cache_dir`` the run starts from an empty cache of its own.
    """
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    docs = documents(spark, tables_dir)
    slim = docs.select("doc_id", "text")
    counted = count_tokens(slim, model, cache_dir or new_folder(spark, "token-counts"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
