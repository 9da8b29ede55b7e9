"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A 64-bit fingerprint holds the majority of each bit over the hashes of a text's word shingles. Two
fingerprints within ``bits`` differing bits are linked. To find the links without comparing all pairs,
the 64 bits are cut into parts; if the allowances of the parts add up to ``bits - parts + 1``, any linked
pair differs by no more than its allowance in at least one part. Correlated bits share a part, and the
allowances (-1 skips a part) are chosen by dynamic programming on estimated rows and candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, spanning_forest
from .tables import small, stored

#: Rows of one bucket that are compared in one piece; larger buckets are split.
PIECE = 2000
#: Cost of moving one row to a bucket, in comparisons of two fingerprints.
MOVE = 30


def simhash(text: str | None, words: int = 3) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all shingles of ``words`` words.

    Words are split at ASCII white space and A-Z is lower-cased. A text of fewer words is one shingle;
    null and texts without words give zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    set_in = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text, words: int = 3):
    """The SimHash of a text column as a signed 64-bit number."""
    return F.pandas_udf(lambda texts: pd.Series([simhash(t, words) for t in texts], dtype="int64"), "bigint")(text)


def _cooccurrence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((64, 64))
    for batch in batches:
        bits = np.unpackbits(batch.fingerprint.to_numpy().view(np.uint8), bitorder="little").reshape(-1, 64)
        for rows in np.array_split(bits.astype(np.float32), len(bits) // 100_000 + 1):
            total += rows.T @ rows
    yield pd.DataFrame({"cell": np.arange(4096), "n": total.ravel()})


def grouped_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` parts of near equal width, each grown by its most correlated free bit."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((together / n - np.outer(share, share)) / np.outer(spread, spread))
    free, groups = set(range(64)), []
    for k in range(parts):
        group = [min(free)]
        free.remove(group[0])
        while len(group) < 64 * (k + 1) // parts - 64 * k // parts:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allowances(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """The cheapest choice of one allowance for each part that adds up to ``total``, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for allowed, more in part.items():
                if done + allowed not in reached or cost + more < reached[done + allowed][0]:
                    reached[done + allowed] = (cost + more, [*chosen, allowed])
        best = reached
    return best[total]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def search_plan(fingerprints: DataFrame, bits: int) -> list[tuple[list[int], int]]:
    """(bits of the part, allowance) for the parts to probe, from statistics of all distinct fingerprints."""
    cells = fingerprints.mapInPandas(_cooccurrence, "cell int, n double").groupBy("cell").agg(F.sum("n")).collect()
    together = np.zeros(4096)
    for cell, value in cells:
        together[cell] = value
    together, n = together.reshape(64, 64), fingerprints.count()
    if not n:
        return []
    cuts = {parts: grouped_bits(together, n, parts) for parts in range(2, max(bits + 1, 2) + 1)}
    masks = [F.struct(F.lit(parts).alias("parts"), F.lit(i).alias("part"),
                      F.col("fingerprint").bitwiseAND(F.lit(_mask(group))).alias("value"))
             for parts, groups in cuts.items() for i, group in enumerate(groups)]
    same = {(r.parts, r.part): r.pairs for r in
            fingerprints.select(F.inline(F.array(*masks))).groupBy("parts", "part", "value").count()
            .groupBy("parts", "part").agg(F.sum(F.col("count") * F.col("count").cast("double")).alias("pairs"))
            .collect()}
    differ = 2 * (share := np.diag(together) / n) * (1 - share)
    plans = []
    for parts, groups in cuts.items():
        costs = []
        for i, group in enumerate(groups):
            grown = [1.0] + [0.0] * bits
            for b in group:
                for k in range(bits, 0, -1):
                    grown[k] += grown[k - 1] * differ[b] / (1 - differ[b])
            rows = np.cumsum([comb(len(group), k) for k in range(bits + 1)])
            costs.append({-1: 0.0} | {k: n * rows[k] * MOVE + same[parts, i] * sum(grown[: k + 1])
                                      for k in range(bits + 1)})
        cost, chosen = allowances(costs, bits - parts + 1)
        plans.append((cost, [(group, k) for group, k in zip(groups, chosen) if k >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _linked(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Links within each bucket of rows sorted by bucket, thinned to a spanning forest."""
    a, b, waiting = np.empty(0, np.int64), np.empty(0, np.int64), 0
    rest: pd.DataFrame | None = None

    def compare(rows: pd.DataFrame) -> None:
        nonlocal a, b, waiting
        keys, value = rows[["part", "value", "low", "high"]].to_numpy(), rows.fingerprint.to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        last = np.repeat(np.r_[starts[1:], len(rows)] - 1, np.diff(np.r_[starts, len(rows)]))
        left, step, found = np.arange(len(rows)), 1, [(a, b)]
        while len(left := left[left + step <= last[left]]):
            near = left[np.bitwise_count((value[left] ^ value[left + step]).view(np.uint64)) <= bits]
            found.append((value[near], value[near + step]))
            waiting += len(near)
            if waiting > 1_000_000:
                found, waiting = [spanning_forest(*map(np.concatenate, zip(*found)))], 0
            step += 1
        a, b = map(np.concatenate, zip(*found))

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[["part", "value", "low", "high"]].to_numpy()
        open_from = int(np.flatnonzero((keys != keys[-1]).any(axis=1))[-1:].sum() + 1) if len(rows) else 0
        open_from = 0 if len(rows) and (keys == keys[-1]).all() else open_from
        if open_from:
            compare(rows.iloc[:open_from])
        rest = rows.iloc[open_from:]
    if rest is not None and len(rest):
        compare(rest)
    a, b = spanning_forest(a, b)
    yield pd.DataFrame({"a": a, "b": b})


def fingerprint_links(fingerprints: DataFrame, bits: int = 3) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``bits`` differing bits of each other.

    A bucket of more than ``PIECE`` rows is split into pieces, and each pair of pieces is compared on its own,
    so a large group of near copies is spread over tasks, and each task returns a forest instead of all pairs.
    """
    plan = search_plan(fingerprints, bits)
    if not plan:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    probes = [F.struct(F.lit(i).alias("part"),
                       F.col("fingerprint").bitwiseXOR(F.lit(_mask(flipped))).bitwiseAND(F.lit(_mask(group)))
                       .alias("value"))
              for i, (group, allowed) in enumerate(plan)
              for k in range(allowed + 1) for flipped in combinations(group, k)]
    rows = fingerprints.select("fingerprint", F.inline(F.array(*probes)))
    large = stored(rows.groupBy("part", "value").count().where(F.col("count") > PIECE)
                   .select("part", "value", F.ceil(F.col("count") / PIECE).alias("pieces")), "large-buckets")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    rows = (rows.join(small(large), ["part", "value"], "left").fillna(1, ["pieces"])
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1)))
            .select("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "fingerprint"))
    bucket = ["part", "value", "low", "high"]
    return (rows.repartition(*bucket).sortWithinPartitions(*bucket)
            .mapInPandas(lambda batches: _linked(batches, bits), "a bigint, b bigint"))


def near_duplicate_groups(documents: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id that links of at most ``bits`` differing bits reach, itself included.
    Null and empty texts have fingerprint zero and are linked like any other. Rows that repeat a doc_id are
    all kept. An empty table gives no rows; other columns are not read.
    """
    marked = stored(documents.select("doc_id", fingerprint_column(F.col("text"), words).alias("fingerprint")),
                    "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), bits))
    rooted = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return (marked.join(small(named), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
