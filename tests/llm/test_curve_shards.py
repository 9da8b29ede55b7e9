import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm import curve_shards as cs


@pytest.mark.parametrize("dimensions", [2, 3])
def test_curve_visits_every_cell_once_and_moves_one_step(spark, dimensions):
    cells = spark.range(16 ** dimensions).select(*(F.shiftright("id", 4 * i).bitwiseAND(15).alias(f"x{i}") for i in range(dimensions)))
    path = sorted((r.place, r) for r in cells.withColumn("place", cs.hilbert_index([F.col(c) for c in cells.columns])).collect())
    assert [p for p, _ in path] == list(range(16 ** dimensions))
    assert all(sum(abs(a[i] - b[i]) for i in range(dimensions)) == 1 for (_, a), (_, b) in zip(path, path[1:]))


@pytest.mark.parametrize("piece", [7, 100_000])
def test_shards_are_even_and_slots_gapless(spark, monkeypatch, piece):
    monkeypatch.setattr(cs, "PIECE", piece)
    rng = random.Random(1)
    rows = [(i, rng.randint(0, 500), rng.choice(["en", "de", None, ""]), "hot" if i % 3 else f"s{i}") for i in range(203)]
    rows += [rows[0]] * 5 + [(None, None, None, None)] * 3
    df = spark.createDataFrame(rows, "doc_id bigint, size bigint, lang string, source string")
    found = cs.curve_shards(df, ["size", "lang", "source"], 8).collect()
    by = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert sum(map(len, by.values())) == 211 and {len(v) for v in by.values()} == {26, 27}
    assert all(v == list(range(len(v))) for v in by.values())
    assert cs.curve_shards(df.limit(0), ["size", "lang"], 8).count() == 0
    assert sorted((r.shard, r.slot) for r in cs.curve_shards(df.limit(3), ["lang"], 8).collect()) == [(0, 0), (1, 0), (2, 0)]


def test_written_shards_hold_narrow_ranges(spark, tmp_path):
    rows = spark.range(4096).select((F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"))
    cs.write_shards(cs.curve_shards(rows, ["a", "b"], 8), str(tmp_path / "out"))
    ranges = spark.read.parquet(str(tmp_path / "out")).groupBy("shard").agg(
        (F.max("a") - F.min("a") + 1).alias("a"), (F.max("b") - F.min("b") + 1).alias("b")).collect()
    # an unordered cut would leave each shard 64 wide both ways
    assert all(r.a * r.b <= 64 * 64 / 2 for r in ranges)


def test_texts_with_a_common_begin_are_told_apart(spark):
    rows = spark.range(800).select(F.format_string("https://example.org/%03d", F.col("id") % 400).alias("source"))
    ranges = cs.curve_shards(rows, ["source"], 8).groupBy("shard").agg(F.min("source").alias("a"), F.max("source").alias("b")).orderBy("shard").collect()
    assert all(int(r.b[-3:]) - int(r.a[-3:]) <= 75 for r in ranges)
