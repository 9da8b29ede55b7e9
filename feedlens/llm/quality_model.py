"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of characters.

Runs of four characters are counted as they are, in any script, over all trusted texts. Every run that some
document has gets its probability by joins with the counts of the run, of its context and of its shorter run, order
by order. These tables grow with the texts. The probabilities of a document's own runs are then added up.
A text is kept if its perplexity does not exceed a quantile of the trusted texts of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import portions, small, stored

#: A run is ``ORDER`` UTF-16 units of ``UNIT`` bits, so it fits a 64-bit number without loss.
ORDER, UNIT = 4, 16
#: About how many runs every task knows, the most frequent ones. Any other is less than this share of all characters, so
#: none weighs on one task.
FREQUENT = 1_000_000
#: An odd number whose multiples spread over 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The runs that end at each unit of each text and at its end, and the number of the text each is from.

    Blanks stand before a text; null counts as empty.
    """
    packed = [f"   {t or ''} ".encode("utf-16-le") for t in texts]
    units = np.frombuffer(b"".join(packed), np.uint16).astype(np.int64)
    lengths = np.array([len(p) // 2 for p in packed], dtype=np.int64)
    ends = np.cumsum(lengths)
    inside = np.ones(len(units), bool)
    for across in (1, 2, 3):
        inside[ends - across] = False
    run = units[:-3] << 48 | units[1:-2] << 32 | units[2:-1] << 16 | units[3:]
    return run[inside[:-3]], np.repeat(np.arange(len(texts)), lengths - 3)


def run_counts(texts: DataFrame) -> DataFrame:
    """(run, n, times) over the whole texts of ``texts`` (text, trusted): how often trusted ones have it, and all."""
    def merged(found: list[np.ndarray]) -> np.ndarray:
        run, n, times = np.concatenate(found, axis=1)
        order = np.argsort(run)
        run = run[order]
        starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        return np.stack([run[starts], np.add.reduceat(n[order], starts), np.add.reduceat(times[order], starts)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for batch in batches:
            trusted, done = batch["trusted"].to_numpy(zero_copy_only=False).astype(bool), 0
            for portion in portions(text.as_py() for text in batch["text"]):
                run, row = runs(portion)
                for is_trusted in (False, True):
                    seen, times = np.unique(run[trusted[done + row] == is_trusted], return_counts=True)
                    found.append(np.stack([seen, times * is_trusted, times]))
                    waiting += len(seen)
                done += len(portion)
                if waiting > 2_000_000:
                    found = [merged(found)]
                    waiting = found[0].shape[1]
                    if waiting > 1_000_000:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, found[0])), ["run", "n", "times"])
                        found, waiting = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(found))), ["run", "n", "times"])

    return (texts.select("text", "trusted").mapInArrow(count, "run bigint, n bigint, times bigint")
            .groupBy("run").agg(F.sum("n").alias("n"), F.sum("times").alias("times")))


def discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2, and 3 or more, from how many runs have 1 to 4."""
    found = {r.n: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (found.get(k, 0) for k in (1, 2, 3, 4))
    if not n1 * n2 * n3:
        return [0.5, 0.75, 1.0]  # too few rare runs to estimate them
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * more / n, 0.0), float(k)) for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def probabilities(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(run, p) for every row of ``wanted`` (run), runs of ``order`` units: the probability of its last unit after
    the others, from ``counts`` (run, n)."""
    last = F.col("run").bitwiseAND(F.lit((1 << UNIT * (order - 1)) - 1).cast("bigint"))
    context = F.shiftrightunsigned("run", UNIT)
    if order == 1:
        lower = counts.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("end"), F.lit(2.0 ** -UNIT).alias("lower"))
    else:
        # a shorter run counts once for each unit that it follows
        follows = stored(counts.groupBy(last.alias("run")).agg(F.count("*").alias("n")), "run-continuations")
        lower = probabilities(wanted.select(last.alias("run")).distinct(), follows, order - 1).select(
            F.col("run").alias("end"), F.col("p").alias("lower"))
    one, two, more = discounts(counts)
    off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(off).alias("spare"))
    return stored(wanted.join(counts, "run", "left").withColumn("context", context).withColumn("end", last)
                  .join(contexts, "context", "left").join(lower, "end")
                  .select("run", F.when(F.col("total").isNull(), F.col("lower")).otherwise(
                      (F.coalesce(F.greatest(F.col("n") - off, F.lit(0.0)), F.lit(0.0)) + F.col("spare") * F.col("lower"))
                      / F.col("total")).alias("p")), "run-probabilities")


class RunLogs:
    """Logarithms of the probabilities of many runs, found for whole arrays of runs at once.

    Each run hashes to a slot. The runs come in the order of their frequency, the rarest first, so a slot keeps its most
    frequent run; the others are searched for.
    """

    def __init__(self, run: np.ndarray, log_p: np.ndarray):
        self.bits = np.uint64(64 - max(len(run), 1).bit_length() - 1)
        self.slots = np.zeros(1 << 64 - int(self.bits), np.int64)
        self.logs = np.full(len(self.slots), np.nan)
        at = self.slot(run)
        self.slots[at], self.logs[at] = run, log_p
        order = np.argsort(run)
        self.run, self.log_p = run[order], log_p[order]

    def slot(self, run: np.ndarray) -> np.ndarray:
        return run.view(np.uint64) * SPREAD >> self.bits

    def find(self, run: np.ndarray) -> np.ndarray:
        """The logarithm for each run, NaN for those without one."""
        at = self.slot(run)
        found = self.logs[at]
        others = np.flatnonzero(self.slots[at] != run)
        if len(others):
            found[others] = np.nan
            if len(self.run):
                place = np.minimum(np.searchsorted(self.run, run[others]), len(self.run) - 1)
                found[others] = np.where(self.run[place] == run[others], self.log_p[place], np.nan)
        return found


def document_sums(documents: DataFrame, frequent: RunLogs) -> DataFrame:
    """(row, doc_id, lang, run, log_p, n) for ``documents`` (doc_id, text, lang).

    Each document has one row without a run, with the sum over its ``frequent`` runs and their number, and a row for each
    other run, with its number and without log_p.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, done = batch.select(["row", "doc_id", "lang"]), 0
            for portion in portions(text.as_py() for text in batch["text"]):
                run, row = runs(portion)
                log_p = frequent.find(run)
                other = np.isnan(log_p)
                sums = np.bincount(row, np.where(other, 0.0, log_p), len(portion))
                known = np.bincount(row[~other], minlength=len(portion))
                order = np.lexsort((run[other], row[other]))
                rare, at = run[other][order], row[other][order]
                starts = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (at[1:] != at[:-1])][:len(rare)])
                rows = pa.array(done + np.r_[np.arange(len(portion)), at[starts]])
                none = np.r_[np.ones(len(portion), bool), np.zeros(len(starts), bool)]
                yield pa.RecordBatch.from_arrays(
                    [*(column.take(rows) for column in named.columns),
                     pa.array(np.r_[np.zeros(len(portion), np.int64), rare[starts]], mask=none),
                     pa.array(np.r_[sums, np.zeros(len(starts))], mask=~none),
                     pa.array(np.r_[known, np.diff(starts, append=len(rare))])],
                    ["row", "doc_id", "lang", "run", "log_p", "n"])
                done += len(portion)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "text")
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(add_up, f"row bigint, doc_id {kinds['doc_id']}, lang {kinds['lang']}, run bigint, log_p double, n bigint")


def perplexities(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity) for every row of ``documents``, under a model of those with an id in ``trusted_ids``.

    Each task knows the probabilities of the most frequent runs and adds them up per document. Only the rare runs of a
    document are shuffled to meet theirs.
    """
    marked = documents.join(small(trusted_ids.withColumn("trusted", F.lit(True))), "doc_id", "left")
    counts = stored(run_counts(marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))), "run-counts")
    known = probabilities(counts.select("run"), counts.where("n > 0").select("run", "n"))
    logs = known.select("run", F.log(F.greatest("p", F.lit(1e-12))).alias("log_p")).join(counts.select("run", "times"), "run")
    number = counts.count()
    most = 0
    if number > FREQUENT:
        logs = stored(logs, "run-logs")
        most = counts.agg(F.percentile_approx("times", 1 - FREQUENT / number, 100_000)).first()[0]
    frequent = logs.where(F.col("times") > most).toArrow().sort_by([("times", "ascending"), ("run", "ascending")])
    sums = document_sums(documents, RunLogs(frequent["run"].to_numpy(), frequent["log_p"].to_numpy()))
    name = ["row", "doc_id", "lang"]
    if number > FREQUENT:
        sums = stored(sums, "document-sums")
        others = logs.where(F.col("times") <= most).select("run", F.col("log_p").alias("rare_p"))
        found = sums.where("run is not null").join(others, "run").select(*name, (F.col("n") * F.col("rare_p")).alias("log_p"), "n")
        sums = (sums.where("run is null").select(*name, "log_p", "n").union(found)
                .groupBy(*name).agg(F.sum("log_p").alias("log_p"), F.sum("n").alias("n")))
    return sums.select("doc_id", "lang", F.exp(-F.col("log_p") / F.col("n")).alias("perplexity"))


def judged_quality(documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, keep) for every row of ``documents`` (doc_id, text, lang).

    The model learns from the documents whose id is in ``trusted_ids`` (doc_id), but for a third of them, chosen by a
    hash: a text is less surprising to a model that has learned from it, so only those left out show how surprising
    good texts are. The threshold of a language is the ``quantile`` of their perplexities. Where they are too few for
    it, it is their median times what the quantile of all languages is above the median. A language without any, null
    included, takes the threshold of all. Without any trusted text every document is kept. ``documents`` is read
    several times, so pass a stored table.
    """
    ids = stored(trusted_ids.select("doc_id").where("doc_id is not null").distinct()
                 .withColumn("left_out", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "trusted-ids")
    rated = stored(perplexities(documents, ids.where("not left_out").select("doc_id")), "perplexities")
    unseen = rated.join(small(ids.where("left_out").select("doc_id")), "doc_id", "left_semi")

    def at(share: float, column: str = "perplexity") -> Column:
        return F.percentile_approx(column, share, 10_000)

    overall = unseen.agg(at(quantile).alias("overall"))
    limits = stored(unseen.where("lang is not null").groupBy("lang")
                    .agg(at(quantile).alias("own"), at(0.5).alias("median"), F.count("*").alias("texts")), "language-limits")
    # one row for each language
    spread = (unseen.join(F.broadcast(limits), "lang").withColumn("relative", F.col("perplexity") / F.col("median"))
              .agg(at(quantile, "relative").alias("spread")))
    own = F.when(F.col("texts") * (1 - quantile) >= 1, F.col("own")).otherwise(F.col("median") * F.col("spread"))
    return (rated.join(F.broadcast(limits), "lang", "left").crossJoin(F.broadcast(overall)).crossJoin(F.broadcast(spread))
            .withColumn("threshold", F.coalesce(own, "overall"))
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("keep")))
