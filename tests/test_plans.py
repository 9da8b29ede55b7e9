"""Physical plans stay in the JVM: no Python UDFs, no window without a partition key, and time
filters pushed into the parquet scan."""

import re

import pytest

from feedlens.operators import etl
from feedlens.plans import jobs, standard
from feedlens.sources import logs, workspace
from feedlens.sources.workspace import checkpointed

LAZY = [
    "daily_feed_kpis", "daily_product_kpis", "new_users", "weekly_audience", "top_posts", "top_cities",
    "traffic_by_source", "approx_weekly_users", "user_feed_activity", "user_message_activity", "user_profiles",
    "user_daily_activity", "activity_slices", "interval_metrics", "detect_anomalies_filled", "anomaly_history",
    "segment_anomaly_history", "experiment_units", "welch_ttest", "smoothed_ttest", "mann_whitney",
    "prob_superiority", "sampled_prob_superiority", "ctr_histogram", "bucket_tests", "poisson_bootstrap",
    "bootstrap_summary", "aa_resample_tests", "linearized_ttest", "cumulative_ab_tests", "feed_overview",
    "product_overlap", "retention_by_source", "weekly_retention", "campaign_cohort", "outage_segments",
    "sample_ratio_check",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_is_jvm_only_and_windows_are_partitioned(name, spark, sf0001):
    plan = plan_of(getattr(standard, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line


@pytest.mark.parametrize("name", ["daily_feed_kpis", "top_posts", "interval_metrics", "feed_intraday"])
def test_time_filters_reach_the_scan(name, spark, sf0001):
    plan = plan_of(getattr(standard, name)(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("GreaterThanOrEqual(time" in s and "LessThan(time" in s for s in scans)


@pytest.mark.parametrize("name", ["retention_by_source", "weekly_retention", "campaign_cohort"])
def test_cohort_queries_read_the_log_once(name, spark, sf0001):
    plan = getattr(standard, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_activity_history_reads_each_log_once(spark, sf0001):
    parts = []

    def keep(part):
        parts.append(plan_of(part))
        return checkpointed(part)

    history = etl.activity_history(logs.read_feed(spark, f"{sf0001}/feed_actions.parquet"),
                                   logs.read_messages(spark, f"{sf0001}/message_actions.parquet"), keep=keep)
    assert [plan.count("FileScan") for plan in parts] == [1, 1] and "FileScan" not in plan_of(history)


def assert_log_rows_are_not_sorted(df):
    """No sort between reading a log and sending its rows on."""
    lines = plan_of(df).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line]
    assert scans
    for at in scans:
        sent = max(i for i in range(at) if "Exchange" in lines[i])
        assert not any("Sort" in line for line in lines[sent:at])


@pytest.fixture
def made_slices(monkeypatch):
    """The daily slices that a job makes on its way, in order."""
    made, make = [], etl.daily_slices

    def daily_slices(*args):
        made.append(make(*args))
        return made[-1]

    monkeypatch.setattr(etl, "daily_slices", daily_slices)
    return made


@pytest.mark.parametrize("name", ["activity_slices", "label_demographics", "user_daily_activity"])
def test_log_rows_are_not_sorted_for_the_latest_profiles(name, spark, sf0001):
    assert_log_rows_are_not_sorted(getattr(standard, name)(spark, sf0001))


def test_written_days_do_not_sort_log_rows_for_the_latest_profiles(spark, sf0001, made_slices):
    standard.write_daily(spark, sf0001)
    assert len(made_slices) == 3
    for slices in made_slices:
        assert_log_rows_are_not_sorted(slices)


def test_catalog_job_does_not_sort_log_rows_for_the_latest_profiles(spark, sf0001, tmp_path, made_slices):
    for database in ("plan_logs", "plan_slices"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / database}'")
    for log in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{sf0001}/{log}.parquet").write.saveAsTable(f"plan_logs.{log}")
    jobs.catalog_slices_job(spark, "plan_logs", "plan_slices.daily", "2025-04-07")
    assert len(made_slices) == 1
    assert_log_rows_are_not_sorted(made_slices[0])
    spark.sql("DROP DATABASE plan_logs CASCADE")
    spark.sql("DROP DATABASE plan_slices CASCADE")


def test_rolling_audience_reads_each_log_once(spark, sf0001):
    assert plan_of(standard.rolling_audience(spark, sf0001)).count("FileScan") == 2


def test_distinct_rows_are_dealt_over_more_tasks_the_more_there_are(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 10)
    log = spark.range(2000).selectExpr("id", "timestamp_seconds(id) as time", "string(id % 7) as os", "string(id % 5) as city",
                                       "int(id % 80) as age")
    jobs.log_cleanup_job(spark, {"made_up": log}, str(tmp_path))
    assert len(spark.read.parquet(f"{tmp_path}/made_up").inputFiles()) > 100
