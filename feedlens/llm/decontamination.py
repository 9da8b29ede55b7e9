"""Finds passages of benchmark items in documents, by a prefix-filtered join on word shingles.

A window of an item occurs in a document only if all its shingles do, so it is enough to look for one of them.
All places where documents have a shingle of an item are listed first. Of each window only the shingle with the
fewest such places is followed up; its place fixes where the window would begin, and these candidates are
compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import small, stored

#: A run of letters, digits and bytes beyond ASCII, after A-Z is lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a shingle; an item of fewer words is one shingle.
SHINGLE = 3


def words_of(text: Column) -> Column:
    """The words of a text column as an array; null has none.

    Only A-Z may be lower-cased. So text beyond ASCII is read as if each of its UTF-8 bytes were a letter:
    lower() then changes lead bytes too, but always alike, and no two different words become equal.
    """
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.lower(F.when(plain, text).otherwise(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def placed_shingles(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (with words) as one row for each shingle of ``size`` words: its place (at) and text (shingle)."""
    shifted = F.arrays_zip(*(F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(size)))
    kept = [c for c in rows.columns if c != "words"]
    return (rows.select(*kept, F.posexplode(shifted).alias("at", "of"))
            .where(F.col(f"of.w{size - 1}").isNotNull())
            .select(*kept, "at", F.concat_ws(" ", *(f"of.w{k}" for k in range(size))).alias("shingle")))


def window_anchors(items: DataFrame, placed: DataFrame, counts: DataFrame, length: int) -> DataFrame:
    """One row for each shingle that is the rarest of some windows of an item (item, item_id, words).

    ``placed`` has the items' shingles (item, size, at, shingle) and ``counts`` (shingle, n) how often documents
    have them; a window with one that they lack occurs nowhere. The windows around one such shingle follow
    each other, so an anchor holds the words from the first window's begin to the last one's end (``context``),
    the shingle's place in them (``back``) and the windows' number and length.
    """
    both = placed.join(items, "item").withColumn("length", F.least(F.size("words"), F.lit(length)))
    first = F.greatest(F.col("at") - F.col("length") + F.col("size"), F.lit(0))
    last = F.least(F.col("at"), F.size("words") - F.col("length"))
    rarest = (both.join(counts, "shingle", "left").fillna(0, ["n"])
              .select("item", "n", "at", "shingle", F.explode(F.sequence(first, last)).alias("start"))
              .groupBy("item", "start").agg(F.min(F.struct("n", "at", "shingle")).alias("rarest")).where("rarest.n > 0"))
    runs = (rarest.groupBy("item", F.col("rarest.at").alias("at"), F.col("rarest.shingle").alias("shingle"))
            .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    return (runs.join(items, "item").withColumn("length", F.least(F.size("words"), F.lit(length)))
            .select("shingle", "item_id", "length", (F.col("at") - F.col("first")).alias("back"),
                    (F.col("last") - F.col("first") + 1).alias("windows"),
                    F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("length")).alias("context")))


def _occurring(candidate: Column, words: Column) -> Column:
    """The windows of a candidate that the document has word by word, as (start, length, item_id)."""
    def equal(k: Column) -> Column:
        start = candidate["start"] + k
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, candidate["length"])
                               == F.slice(candidate["context"], k + 1, candidate["length"]))

    return F.transform(F.filter(F.sequence(F.lit(0), candidate["windows"] - 1), equal),
                       lambda k: F.struct((candidate["start"] + k).alias("start"), candidate["length"].alias("length"),
                                          candidate["item_id"].alias("item_id")))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): n_words, n_hit, items (sorted ids as text) and n_items.

    A window is ``length`` consecutive words of a ``benchmark`` text (item_id, text), or all words of a shorter
    one. n_hit counts the document's words inside any occurrence of a window; items are those with occurring
    windows. Null texts have no words, and items without words have no windows. Items that share an id count
    as one; an item without an id counts in n_hit alone. Repeated documents are all kept.
    """
    read = documents.select("doc_id", "text")
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    size = F.least(F.size("words"), F.lit(SHINGLE))
    sizes = sorted(r[0] for r in items.select(size).distinct().collect()) or [SHINGLE]
    ours = stored(reduce(DataFrame.union, (
        placed_shingles(items.where(size == k).select("item", F.lit(k).alias("size"), "words"), k) for k in sizes)), "item-shingles")
    wanted = small(stored(ours.select("shingle").distinct(), "benchmark-shingles"))
    split = read.select("doc_id", words_of(F.col("text")).alias("words")).select("doc_id", F.size("words").alias("n_words"), "words")
    places = stored(reduce(DataFrame.union, (placed_shingles(split, k).join(wanted, "shingle") for k in sizes)), "shingle-places")
    counts = places.groupBy("shingle").agg(F.count("*").alias("n"))
    anchors = stored(window_anchors(items, ours, counts, length), "window-anchors")
    start = F.col("at") - F.col("back")
    found = (places.join(small(anchors), "shingle")
             .where((start + F.col("windows") > 0) & (start + F.col("length") <= F.col("n_words")))
             .select("doc_id", F.struct(start.alias("start"), "windows", "length", "context", "item_id").alias("candidate")))
    candidates = stored(found.groupBy(F.col("doc_id").alias("in_doc"))
                        .agg(F.collect_list("candidate").alias("candidates")), "window-candidates")
    checked = (read.join(small(candidates), read.doc_id.eqNullSafe(F.col("in_doc")), "left")
               .withColumn("words", words_of(F.col("text")))
               .select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.when(
                   F.col("candidates").isNotNull(),
                   F.flatten(F.transform("candidates", lambda c: _occurring(c, F.col("words"))))).alias("hits")))
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    ids = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item_id"].cast("string")),
                                                 lambda i: i.isNotNull())))
    return (checked.select("doc_id", "n_words",
                           F.coalesce(F.size(F.array_distinct(places)).cast("bigint"), F.lit(0).cast("bigint")).alias("n_hit"),
                           F.coalesce(ids, F.array().cast("array<string>")).alias("items"))
            .withColumn("n_hit", F.greatest("n_hit", F.lit(0).cast("bigint")))
            .withColumn("n_items", F.size("items").cast("bigint")))
