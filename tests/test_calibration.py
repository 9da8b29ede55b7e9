"""The calibration of A/B tests: each replicate's p-values equal those of the tests run on its drawn samples."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiments, resampling
from feedlens.plans import jobs

from .helpers import empty_feed, units


def made_up_pool(spark):
    """Two arms of users whose likes and views are made up for the test."""
    return units(spark, {2: [(i * 7 % 5, 5 + i % 11) for i in range(40)], 3: [(i * 3 % 7, 6 + i % 13) for i in range(40)] + [(0, 0)]})


def test_p_values_equal_the_single_tests(spark):
    drawn = resampling.draw_sample_pairs(made_up_pool(spark), n_tests=2, size=30).cache()
    assert {r["sum(draws)"] for r in drawn.groupBy("replicate", "in_b").agg(F.sum("draws")).collect()} == {30}
    found = {(r.test, r.lift, r.replicate): r.p_value for r in resampling.calibration_tests(drawn).collect()}
    assert len(found) == 16
    for lift in (0.0, 0.25):
        likes = F.col("likes") * F.when(F.col("in_b"), 1 + lift).otherwise(1.0)
        sample = (drawn.where("replicate = 1").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("draws").cast("int"))))
                  .select(F.col("in_b").cast("int").alias("exp_group"), likes.alias("likes"), "views")
                  .withColumn("ctr", F.col("likes") / F.col("views")).cache())
        # group_ctr sums whole likes, so the lifted ones are counted in quarters, which changes no p-value of the smoothed test
        scaled = sample.withColumns({"likes": F.col("likes") * 4, "ctr": F.col("ctr") * 4})
        want = {"ctr_welch": experiments.welch_ttest(sample, "ctr", 0, 1), "smoothed_welch": experiments.smoothed_ttest(scaled, 0, 1),
                "linearized_welch": experiments.linearized_ttest(scaled, 0, 1), "ctr_mann_whitney": experiments.mann_whitney(sample, "ctr", 0, 1)}
        for test, result in want.items():
            assert found[test, lift, 1] == pytest.approx(result.first().p_value, rel=1e-8), (test, lift)


def test_rates_are_near_five_percent_without_and_higher_with_a_lift(spark):
    drawn = resampling.draw_sample_pairs(made_up_pool(spark), n_tests=2000, size=100)
    rates = {(r.test, r.lift): r.rate for r in resampling.rejection_rates(resampling.calibration_tests(drawn)).collect()}
    assert len(rates) == 8
    for (test, lift), rate in rates.items():
        # the smoothed test pulls each sample to its own ctr and so rejects too often: what this job is there to show
        assert rate > 15 if lift else (3 < rate < 7 or test == "smoothed_welch"), (test, lift, rate)


def test_no_users_give_no_rates(spark, tmp_path):
    found = jobs.test_calibration_job(spark, empty_feed(spark), str(tmp_path), n_tests=10).collect()
    assert [(r.n_tests, r.rejected, r.rate) for r in found] == [(0, 0, None)] * 8
