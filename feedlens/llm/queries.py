"""Each corpus operation over a folder of tables, with its standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import new_folder
from . import (curve_shards, decontamination, language_id, near_duplicates, piece_encoding, quality_model,
               repeated_passages, token_alignment, token_counts, toxic_spans)
from .tables import stored


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_share(parts: int) -> Column:
    """Which of ``parts`` fixed shares of the documents a doc_id belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in at most 3 bits."""
    return near_duplicates.near_duplicate_groups(table(spark, tables, "documents"), words=3, bits=3)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with passages of ten words or more from a benchmark, and the items they are from."""
    found = decontamination.benchmark_hits(table(spark, tables, "documents"), table(spark, tables, "benchmark"), 10)
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of the well-rated ones, and whether it is kept."""
    trusted = table(spark, tables, "labels").where("quality = 1")
    return quality_model.judged_quality(table(spark, tables, "documents"), trusted)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, and whether decoding the stored ids gives the text back."""
    model, text = tokenizer_file("piece_bpe_32k.model"), F.coalesce("text", F.lit(""))
    ids = stored(table(spark, tables, "documents").select("doc_id", F.sha2(text, 256).alias("digest"),
                                                          piece_encoding.encoded(F.col("text"), model).alias("piece_ids")), "piece-ids")
    return ids.select("doc_id", "piece_ids", F.size("piece_ids").cast("bigint").alias("n_pieces"),
                      (F.sha2(piece_encoding.decoded(F.col("piece_ids"), model), 256) == F.col("digest")).alias("round_trip"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of the documents along a Hilbert curve over size, language and source."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"),
        "document-sizes")
    return curve_shards.curve_shards(rows, ["size", "lang", "source"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model of three quarters of them; the rest is held out."""
    documents, held_out = table(spark, tables, "documents"), id_share(4) == 2
    model = language_id.train(documents.where(~held_out))
    return documents.withColumn("found", language_id.predicted(model, F.col("text"))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model of four fifths of the labelled ones; the rest is held out."""
    documents, held_out = table(spark, tables, "documents"), id_share(5) == 0
    model = toxic_spans.train(documents, table(spark, tables, "labels").where(~held_out))
    return documents.withColumn("found", toxic_spans.judged(model, F.col("text"))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.spans")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, and whether it exceeds a context of 512."""
    counts = token_counts.cached_counts(table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                        new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the byte-level and SentencePiece tokens of every document line up, and how common its links are."""
    rows = token_alignment.alignments(table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), *(c if c != "groups" else digest for c in rows.columns)),
                  "token-alignments")
    return token_alignment.link_support(rows, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats a string of 100 bytes of earlier text, and a digest of the rest."""
    return repeated_passages.without_repeats(table(spark, tables, "documents"), 100).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
