import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.llm import near_duplicates as nd
from feedlens.llm.components import connected_components

from .made_up import ODD, documents, sentence


def plain_simhash(text):
    """Bit by bit, as defined."""
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, bits=3):
    """The smallest index that each value reaches, by comparing all pairs."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= bits:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [sentence(rng, n=60) for _ in range(40)]
    texts += [t + " end" for t in texts[:20]] + texts[:10] + ODD + ODD
    got = sorted(nd.near_duplicate_groups(documents(spark, texts).withColumn("fingerprint", F.lit(1))).collect())
    values = [plain_simhash(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{v:016x}" for v in values]
    assert [r.component_id for r in got] == plain_groups(values)


@pytest.mark.parametrize("piece", [5, 2000])
def test_a_large_group_of_near_fingerprints_keeps_all_links(spark, monkeypatch, piece):
    """Pieces of five rows force the splitting of buckets that a large group needs."""
    monkeypatch.setattr(nd, "PIECE", piece)
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(140):  # chains of near neighbours
        values.append(values[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    rows = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(nd.fingerprint_links(rows, 3)).collect()}
    root = [found.get(v - (v >> 63 << 64), v - (v >> 63 << 64)) for v in values]
    want = plain_groups(values)
    assert len(set(zip(root, want))) == len(set(root)) == len(set(want))


def test_wider_distances_use_unequal_allowances():
    cost, chosen = nd.allowances([{-1: 0, 0: 100, 1: 1000}, {-1: 0, 0: 1, 1: 5}, {-1: 0, 0: 1, 1: 5}], 0)
    assert (cost, sorted(chosen)) == (6, [-1, 0, 1])
    together = np.eye(64) * 50 + 25
    assert sorted(b for g in nd.grouped_bits(together, 100, 3) for b in g) == list(range(64))


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, 901: 900}


def test_empty_table(spark):
    assert nd.near_duplicate_groups(documents(spark, [])).count() == 0
