"""Token counts of documents, kept in a cache by content and tokenizer digest.

The counts of texts seen before are joined from the cache; each distinct new text is encoded once, and its
count is appended to the cache for later runs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import path_exists
from .tables import small, stored

CACHE_SCHEMA = "tokenizer string, content string, n_tokens bigint"


def tokenizer_digest(path: str) -> str:
    """SHA-256 of a tokenizer file: another version of a tokenizer has counts of its own."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


#: A single space between two words. Byte-level tokenizers always begin a token there.
GAP = re.compile(r" (?=\S)(?<=\S )")


@lru_cache(maxsize=4)
def counter(path: str, remembered: int = 400_000) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens, without added special tokens.

    A byte-level BPE tokenizer without a normaliser treats every " word" alike wherever it stands, so the
    library encodes each such piece once and its count is remembered, for up to ``remembered`` pieces.
    Python workers outlive their tasks, and so does this memory. Other tokenizers get whole texts.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counts: dict[str, int] = {}

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    def by_piece(texts: list[str]) -> list[int]:
        if len(counts) > remembered:
            counts.clear()
        totals = []
        for text in texts:
            first, *rest = GAP.split(text)
            for piece in rest:
                if piece not in counts:
                    counts[piece] = count(" " + piece)
            totals.append(count(first) + sum(map(counts.__getitem__, rest)))
        return totals

    with open(path, encoding="utf-8") as f:
        parts = json.load(f)
    before = parts["pre_tokenizer"] or {}
    alike = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
             and not parts["normalizer"])
    return by_piece if alike else lambda texts: list(map(count, texts))


def cached_counts(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents`` (doc_id, text), null texts counting as empty.

    ``tokenizer`` is a file that every executor has (.json or .model); ``cache`` a folder of earlier counts,
    which need not exist yet. If a run is repeated after a failure, a count can be stored twice; readers take
    one of each digest. Repeated doc_ids are all kept, and other columns are not read.
    """
    spark, version = documents.sparkSession, tokenizer_digest(tokenizer)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = stored(texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
                                 F.sha2("text", 256).alias("content")), "content-digests")

    def known() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache) if path_exists(spark, cache) else \
            spark.createDataFrame([], CACHE_SCHEMA)
        return rows.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    # one row stands for all with the same text; only its id and digest are moved, not the text
    misses = stored(marked.join(known(), "content", "left_anti").groupBy("content")
                    .agg(F.min("doc_id").alias("doc_id")), "uncounted-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"content": batch.content, "n_tokens": counter(tokenizer)(batch.text.tolist())})

    wanted = small(misses.withColumnRenamed("content", "wanted"))
    new = (texts.join(wanted, texts.doc_id.eqNullSafe(wanted.doc_id)).select("text", "wanted")
           .withColumn("content", F.sha2("text", 256)).where("content = wanted").select("content", "text")
           .mapInPandas(count, "content string, n_tokens bigint"))
    new.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)
    return marked.join(known(), "content").select("doc_id", "n_bytes", "n_tokens")
