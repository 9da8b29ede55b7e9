"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (node, smallest node of its component) that connect what the edges a-b connect."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = index.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(u):
        ru, rv = root[u], root[v]
        apart = ru != rv
        u, v, ru, rv = u[apart], v[apart], ru[apart], rv[apart]
        np.minimum.at(root, np.maximum(ru, rv), np.minimum(ru, rv))
        while (root != root[root]).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component being the smallest node it reaches.

    Alternates large-star and small-star steps: each links neighbours to the smallest one, so a chain
    shrinks geometrically and every component ends as one star. Nothing leaves the cluster but a checksum
    of the edges, by which the end is seen. Edges of a node with itself are ignored.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, seen = stored(pairs, "edges"), None
    while True:
        total = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == seen:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = total
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = (joined.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", "low")).distinct())
        pairs = stored(small, "edges")
