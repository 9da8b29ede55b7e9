"""Seeded resampling: reproducible, independent of partitioning, and calibrated."""

import math

import pytest
from pyspark.sql import functions as F

from feedlens.functions.distributions import poisson_cdf_table
from feedlens.operators import resampling as B

from .helpers import units


@pytest.fixture(scope="module")
def arms(spark):
    data = {1: [(i % 7, 10 + i % 5) for i in range(60)], 2: [((i * 3) % 7, 10 + i % 4) for i in range(50)]}
    return units(spark, data).cache()


def test_bootstrap_ignores_partitioning(arms):
    a = B.poisson_bootstrap(arms, 50, seed=3)
    b = B.poisson_bootstrap(arms.repartition(7, "user_id"), 50, seed=3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == 100


def test_bootstrap_weights_follow_poisson(spark):
    one = spark.createDataFrame([(1, u, 1, 1, 1.0) for u in range(400)],
                                "exp_group int, user_id bigint, likes bigint, views bigint, ctr double")
    w = (one.select("exp_group", "user_id", F.explode(F.sequence(F.lit(0), F.lit(49))).alias("replicate"))
         .select(B.poisson_weight(B.uniform_from_hash(B.md5_u32(F.lit(0), F.col("exp_group"), F.col("user_id"),
                                                                  F.col("replicate")))).alias("w")))
    stats = w.agg(F.avg("w").alias("m"), F.avg((F.col("w") == 0).cast("double")).alias("p0")).first()
    assert abs(stats.m - 1) < 0.03 and abs(stats.p0 - math.exp(-1)) < 0.02
    assert poisson_cdf_table()[0] == pytest.approx(math.exp(-1))


def test_dense_index_is_a_permutation(arms):
    idx, sizes = B.dense_index(arms, "exp_group", "user_id")
    got = {(r.exp_group, r.idx) for r in idx.collect()}
    n = {r.exp_group: r.n for r in sizes.collect()}
    assert n == {1: 60, 2: 50}
    assert got == {(1, i) for i in range(60)} | {(2, i) for i in range(50)}


def test_aa_tests_reproducible_and_calibrated(spark):
    same = {2: [(i % 9, 20) for i in range(300)], 3: [(i % 9, 20) for i in range(300)]}
    u = units(spark, same)
    t1 = B.aa_resample_tests(u, 2, 3, n_tests=2000, size=300, seed=1)
    t2 = B.aa_resample_tests(u.repartition(5), 2, 3, n_tests=2000, size=300, seed=1)
    assert t1.exceptAll(t2).count() == 0
    fpr = B.aa_false_positive_rate(t1).first()
    assert fpr.n_tests == 2000 and 3.0 <= fpr.fpr <= 7.0


def test_planted_effect_is_detected(spark):
    u = units(spark, {2: [(i % 5, 20) for i in range(300)], 3: [(2 + i % 5, 20) for i in range(300)]})
    assert B.aa_false_positive_rate(B.aa_resample_tests(u, 2, 3, 200, 300)).first().fpr > 90


def test_sampled_superiority_near_exact(arms):
    from feedlens.operators.experiments import prob_superiority
    exact = prob_superiority(arms, "ctr", 1, 2).first().p
    got = B.sampled_prob_superiority(arms, 1, 2, draws=10000, seed=0).first()
    assert got.draws == 10000 and abs(got.p - exact) <= 0.02


def test_bootstrap_summary_and_difference(arms):
    reps = B.poisson_bootstrap(arms, 200, 0).cache()
    s = {r.exp_group: r for r in B.bootstrap_summary(reps, 1, 2).collect()}
    assert s[1].replicates == 200 and s[1].min_ctr <= s[1].lower <= s[1].upper <= s[1].max_ctr
    assert s[1].overlap == s[2].overlap
    d = B.bootstrap_difference(reps, 1, 2).first()
    assert d.replicates == 200 and d.lower <= d.mean_diff <= d.upper and 0 <= d.share_positive <= 1
