"""Golden values of the experiment statistics on a tiny experiment worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from feedlens.functions.distributions import normal_cdf, student_t_two_sided
from feedlens.operators import experiments as X

from .helpers import units

ARMS = {1: [(1, 4), (2, 4), (3, 5), (2, 10)], 2: [(0, 5), (1, 4), (1, 10), (1, 5)]}


@pytest.fixture(scope="module")
def tiny(spark):
    return units(spark, ARMS).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_group_ctr_is_ratio_of_sums(tiny):
    got = {r.exp_group: r.ctr for r in X.group_ctr(tiny).collect()}
    assert got[1] == pytest.approx(8 / 23)
    assert got[2] == pytest.approx(3 / 24)


def test_welch_on_ctr(tiny):
    r = one(X.welch_ttest(tiny, "ctr", 1, 2))
    assert (r.t, r.dof, r.p_value) == (pytest.approx(2.245444, abs=1e-6), pytest.approx(4.783852, abs=1e-6),
                                       pytest.approx(0.077115, abs=1e-6))


def test_welch_swapping_arms_negates_t(tiny):
    a, b = one(X.welch_ttest(tiny, "ctr", 1, 2)), one(X.welch_ttest(tiny, "ctr", 2, 1))
    assert a.t == pytest.approx(-b.t) and a.p_value == pytest.approx(b.p_value)


def test_ratio_delta_by_hand(spark):
    # ratios 1/2 and 1/4; deviations +-1/4 in arm 1 and +-1/8 in arm 2, so the variances over n are 1/16 and 1/64
    r = one(X.ratio_delta_ttest(units(spark, {1: [(3, 4), (1, 4)], 2: [(3, 8), (1, 8)]}), 1, 2))
    assert (r.n_control, r.n_treatment, r.ratio_control, r.ratio_treatment) == (2, 2, 0.5, 0.25)
    assert r.t == pytest.approx(0.25 / math.sqrt(5 / 64)) and r.dof == pytest.approx(25 / 17)


def test_ratio_delta_null_without_variance_or_views(spark):
    for arms in ({1: [(1, 3), (2, 6)], 2: [(1, 7), (3, 21)]}, {1: [(0, 0), (0, 0)], 2: [(1, 2), (1, 3)]}, {1: [(1, 3), (1, 4)]}):
        r = one(X.ratio_delta_ttest(units(spark, arms), 1, 2))
        assert (r.t, r.dof, r.p_value) == (None, None, None)


def test_cuped_by_hand(spark):
    # ctr is 2 * earlier ctr for users 1 to 4, so theta = 2 and all of them end at the same 0.5; user 5 keeps 0.9
    now = spark.createDataFrame([(1, 1, 0.2), (1, 2, 0.4), (2, 3, 0.6), (2, 4, 0.8), (2, 5, 0.9), (1, 6, None)],
                                "exp_group int, user_id bigint, ctr double")
    before = spark.createDataFrame([(1, 0.1), (2, 0.2), (3, 0.3), (4, 0.4), (5, None), (9, 0.7)], "user_id bigint, ctr double")
    r = one(X.cuped_ttest(now, before, 1, 2))
    assert (r.n_control, r.n_treatment) == (2, 3) and r.theta == pytest.approx(2.0)
    assert r.mean_control == pytest.approx(0.5) and r.mean_treatment == pytest.approx(1.9 / 3)
    plain = 0.02 / 2 + (0.07 / 3) / 3
    assert r.variance_ratio == pytest.approx((0.16 * 2 / 3 / 2) / 3 / plain)
    alike = before.where("ctr is not null").withColumn("ctr", F.lit(0.1))
    flat = one(X.cuped_ttest(now, alike, 1, 2))
    assert flat.theta is None and flat.variance_ratio == pytest.approx(1.0) and flat.mean_control == pytest.approx(0.3)


def test_holm_correction_by_hand(spark):
    rows = [("a", 0.01), ("b", 0.04), ("c", 0.03), ("d", None), ("e", 0.9)]
    got = {r.name: r.p_adjusted for r in X.holm_adjusted(spark.createDataFrame(rows, "name string, p_value double")).collect()}
    assert got == {"a": pytest.approx(0.04), "b": pytest.approx(0.09), "c": pytest.approx(0.09), "d": None, "e": pytest.approx(0.9)}


def test_segment_test_equals_the_test_on_its_rows(spark, sf0001):
    from feedlens.sources.logs import read_feed
    feed = read_feed(spark, f"{sf0001}/feed_actions.parquet")
    rows = {(r.dimension, r.value): r for r in X.experiment_segments(feed, "2025-03-24", "2025-03-30", 1, 2).collect()}
    for key, part in ((("os", "iOS"), feed.where("os = 'iOS'")), (("gender", "Male"), feed.where("gender = 0")),
                      (("age", "18-25"), feed.where("age > 18 and age <= 25"))):
        want = one(X.welch_ttest(X.experiment_units(part, "2025-03-24", "2025-03-30", [1, 2]), "ctr", 1, 2))
        assert (rows[key].n_control, rows[key].t) == (want.n_a, pytest.approx(want.t))
        assert rows[key].p_adjusted >= rows[key].p_value


def test_metric_histograms_count_every_unit(tiny):
    rows = X.metric_histograms(tiny, ((1, 2),), bins=10).collect()
    assert len(rows) == 3 * 2 * 10
    for metric in ("smoothed_ctr", "linearized_likes"):
        assert [sum(r.n for r in rows if (r.metric, r.exp_group) == (metric, arm)) for arm in (1, 2)] == [4, 4]
    assert X.metric_histograms(tiny, ((3, 4),)).count() == 0


def test_welch_null_when_no_variance(spark):
    flat = units(spark, {1: [(1, 2), (1, 2)], 2: [(1, 4), (1, 4)]})
    r = one(X.welch_ttest(flat, "ctr", 1, 2))
    assert r.t is None and r.p_value is None and r.n_a == 2


def test_smoothed_ctr_first_user_and_test(tiny):
    s = {r.user_id: r.smoothed_ctr for r in X.smoothed_ctr(tiny, 5.0).collect()}
    assert s[1] == pytest.approx(0.304348, abs=1e-6)
    r = one(X.smoothed_ttest(tiny, 1, 2, 5.0))
    assert (r.t, r.dof, r.p_value) == (pytest.approx(4.021378, abs=1e-6), pytest.approx(4.532712, abs=1e-6),
                                       pytest.approx(0.012336, abs=1e-6))


def test_smoothing_with_zero_alpha_is_raw_ctr(tiny):
    rows = X.smoothed_ctr(tiny, 0.0).collect()
    assert all(math.isclose(r.smoothed_ctr, r.likes / r.views) for r in rows)


def test_mann_whitney_less(tiny):
    r = one(X.mann_whitney(tiny, "ctr", 2, 1, "less"))
    assert r.u == 2 and r.n_x == 4 and r.n_y == 4
    assert r.z == pytest.approx(-1.606959, abs=1e-6) and r.p_value == pytest.approx(0.054032, abs=1e-6)


def test_u_statistics_add_up(tiny):
    ux = one(X.mann_whitney(tiny, "ctr", 2, 1)).u
    uy = one(X.mann_whitney(tiny, "ctr", 1, 2)).u
    assert ux + uy == 16


def test_prob_superiority_exact(tiny):
    assert one(X.prob_superiority(tiny, "ctr", 1, 2)).p == pytest.approx(13 / 16)


def test_linearized_test_and_control_sum(tiny):
    lin = X.linearized_likes(tiny, 1)
    control_sum = lin.where(F.col("exp_group") == 1).agg(F.sum("linearized_likes")).first()[0]
    assert abs(control_sum) < 1e-12
    r = one(X.linearized_ttest(tiny, 1, 2))
    assert (r.t, r.dof, r.p_value) == (pytest.approx(1.748658, abs=1e-6), pytest.approx(5.709348, abs=1e-6),
                                       pytest.approx(0.133448, abs=1e-6))


def test_t_distribution_tails(spark):
    df = spark.createDataFrame([(2.0, 10.0), (1.0, 1.0)], "t double, dof double")
    p = [r.p for r in df.select(student_t_two_sided(F.col("t"), F.col("dof")).alias("p")).collect()]
    assert p[0] == pytest.approx(0.0733880348, abs=1e-9) and p[1] == pytest.approx(0.5, abs=1e-12)


def test_normal_tail_keeps_tiny_values(spark):
    z = spark.createDataFrame([(-16.0,)], "z double").select(normal_cdf(F.col("z")).alias("p")).first().p
    assert z == pytest.approx(0.5 * math.erfc(16 / math.sqrt(2)), rel=1e-12)


def test_rank_test_with_many_values_matches_brute_force(spark):
    rows = [(1 + (i % 2), i, (i * 37) % 11, 13) for i in range(400)]
    df = spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint") \
        .withColumn("ctr", F.col("likes") / F.col("views"))
    xs = [r[2] / 13 for r in rows if r[0] == 2]
    ys = [r[2] / 13 for r in rows if r[0] == 1]
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in xs for y in ys)
    got = one(X.mann_whitney(df, "ctr", 2, 1))
    assert got.u == pytest.approx(u)
    wins = sum(1 for y in ys for x in xs if y > x) / (len(xs) * len(ys))
    assert one(X.prob_superiority(df, "ctr", 1, 2)).p == pytest.approx(wins)


def test_histogram_shares_edges_and_counts_everything(tiny):
    h = X.histogram(tiny, "ctr", [1, 2], bins=10).collect()
    assert len(h) == 20
    for arm in (1, 2):
        assert sum(r.n for r in h if r.exp_group == arm) == 4
    top = [r for r in h if r.bin == 9 and r.exp_group == 1][0]
    assert top.n == 1 and top.upper == pytest.approx(0.6)


def test_bucket_of_user_is_md5_prefix(spark):
    import hashlib
    df = spark.createDataFrame([(7,), (-3,), (123456789012,)], "user_id bigint")
    got = [r.b for r in df.select(X.user_bucket(F.col("user_id"), 50).alias("b")).collect()]
    want = [int(hashlib.md5(str(u).encode()).hexdigest()[:8], 16) % 50 for u in (7, -3, 123456789012)]
    assert got == want


def test_sample_ratio_check(spark):
    from .helpers import feed_rows
    rows = [(u, 1, "view", "2025-03-25 10:00:00", 0, 20, "c", "iOS", "ads", 1) for u in range(60)]
    rows += [(100 + u, 1, "view", "2025-03-25 10:00:00", 0, 20, "c", "iOS", "ads", 2) for u in range(40)]
    rows += [(1, 1, "like", "2025-03-26 10:00:00", 0, 20, "c", "iOS", "ads", 1)]
    got = {r.exp_group: r for r in X.sample_ratio_check(feed_rows(spark, rows), "2025-03-24", "2025-03-30", [1, 2]).collect()}
    assert (got[1].users, got[2].users, got[1].expected) == (60, 40, 50.0)
    assert got[1].chi2 == pytest.approx(4.0) and got[1].dof == 1
    assert got[1].p_value == pytest.approx(math.erfc(2 / math.sqrt(2)), rel=1e-9)


def test_scorecard_rows_equal_single_tests(spark, sf0001):
    from feedlens.sources.logs import read_feed
    feed = read_feed(spark, f"{sf0001}/feed_actions.parquet")
    card = {(r.control, r.test): r for r in X.experiment_scorecard(feed, "2025-03-24", "2025-03-30", ((1, 2),)).collect()}
    units = X.experiment_units(feed, "2025-03-24", "2025-03-30", [1, 2])
    w = one(X.welch_ttest(units, "ctr", 1, 2))
    assert card[(1, "ctr_welch")].statistic == pytest.approx(w.t)
    assert card[(1, "ctr_welch")].effect == pytest.approx(w.mean_b - w.mean_a)
    lin = one(X.linearized_ttest(units, 1, 2))
    assert card[(1, "linearized_welch")].p_value == pytest.approx(lin.p_value)
    mw = one(X.mann_whitney(units, "ctr", 2, 1, "less"))
    assert card[(1, "ctr_mann_whitney")].statistic == pytest.approx(mw.z)
    assert card[(1, "ctr_mann_whitney")].effect is None
