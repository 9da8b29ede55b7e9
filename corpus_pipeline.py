"""From raw documents to training data: language, toxicity, near copies, benchmark leaks, piece ids.

Each stage reads what its predecessor kept, written as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontamination, language_id, near_duplicates, piece_encoding, toxic_spans
from feedlens.llm.queries import table, tokenizer_file
from feedlens.llm.tables import small, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model recognises with enough confidence."""
    model = language_id.train(docs)
    found = language_id.predicted(model, F.col("text"))
    return (docs.withColumn("_found", found)
            .where((F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= model.reject_below))
            .drop("_found"))


def clean_speech(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxic_spans.train(docs, table(spark, sf_dir, "labels"))
    return docs.withColumn("_found", toxic_spans.judged(model, F.col("text"))).where("_found.score < 0.5").drop("_found")


def numbered(docs: DataFrame) -> DataFrame:
    """The documents in a stored table with a number for each row (_row), as ids can be missing or shared."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, or any if none has one."""
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = near_duplicates.near_duplicate_groups(rows.select(key.alias("doc_id"), "text"), words=3, bits=3)
    first = stored(groups.where("doc_id._row = component_id._row").select("doc_id._row"), "first-copies")
    return rows.join(small(first), "_row", "left_semi").drop("_row")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark."""
    rows = numbered(docs)
    hits = decontamination.benchmark_hits(rows.select(F.col("_row").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"), 10)
    leaked = small(stored(hits.where("n_hit > 0").select(F.col("doc_id").alias("_row")), "leaked-documents"))
    return rows.join(leaked, "_row", "left_anti").drop("_row")


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    return docs.withColumn("piece_ids", piece_encoding.encoded(F.col("text"), tokenizer_file("piece_bpe_32k.model")))


STAGES = [("language", known_language), ("toxicity", clean_speech), ("near copies", without_copies),
          ("benchmarks", without_benchmarks), ("pieces", as_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
