"""Jobs replace only their own partitions, rerun idempotently and resume after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import etl, reports
from feedlens.plans import jobs
from feedlens.sources import logs, sinks


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return logs.read_feed(spark, f"{sf0001}/feed_actions.parquet"), \
        logs.read_messages(spark, f"{sf0001}/message_actions.parquet"), \
        logs.read_slices(spark, f"{sf0001}/slice_daily.parquet")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_slices_job_is_idempotent(spark, small, tmp_path):
    feed, msgs, slices = small
    table = str(tmp_path / "t")
    jobs.copy_table(slices, table, "event_date")
    day = dt.date(2025, 3, 4)
    once = jobs.daily_slices_job(spark, feed, msgs, table, day).cache()
    once.count()
    twice = jobs.daily_slices_job(spark, feed, msgs, table, day)
    assert same(once, twice)
    others = slices.where(F.col("event_date") != F.lit(day))
    assert same(once.where(F.col("event_date") != F.lit(day)), others)
    assert same(once.where(F.col("event_date") == F.lit(day)), etl.daily_slices(feed, msgs, day))


def test_backfill_resumes_without_losing_or_doubling(spark, small, tmp_path):
    feed, msgs, slices = small
    full, part = str(tmp_path / "full"), str(tmp_path / "part")
    jobs.copy_table(slices, full, "event_date")
    jobs.copy_table(slices, part, "event_date")
    expected = jobs.slices_backfill_job(spark, feed, msgs, full, str(tmp_path / "s1"), days_per_batch=5)
    jobs.slices_backfill_job(spark, feed, msgs, part, str(tmp_path / "s2"), days_per_batch=5, max_batches=2)
    resumed = jobs.slices_backfill_job(spark, feed, msgs, part, str(tmp_path / "s2"), days_per_batch=5)
    assert same(expected, resumed)
    kept = slices.where(F.col("event_date") < F.lit(dt.date(2025, 3, 3)))
    assert same(expected.where(F.col("event_date") < F.lit(dt.date(2025, 3, 3))), kept)


def test_backfill_reuses_finished_work_until_files_arrive(spark, small, tmp_path, monkeypatch):
    state, table, logged = str(tmp_path / "state"), str(tmp_path / "table"), str(tmp_path / "feed")
    feed, msgs, slices = small
    feed.where("time < '2025-03-10'").write.parquet(logged)
    jobs.copy_table(slices, table, "event_date")
    passes, history = [], etl.activity_history
    monkeypatch.setattr(etl, "activity_history", lambda *a, **k: passes.append(1) or history(*a, **k))

    def run(**limits):
        return jobs.slices_backfill_job(spark, logs.read_feed(spark, logged), msgs, table, state, **limits)

    run(max_batches=1)
    run(max_batches=1)
    run()
    assert len(passes) == 1
    feed.where("time >= '2025-03-10'").write.mode("append").parquet(logged)
    found = run()
    assert len(passes) == 2
    assert same(found.where("event_date >= '2025-03-03'"), etl.slices_history(feed, msgs))


def test_publish_replaces_a_rerun(spark, small, tmp_path):
    feed, _, _ = small
    target = str(tmp_path / "pub")
    for run in (dt.date(2025, 4, 6), dt.date(2025, 4, 7), dt.date(2025, 4, 7)):
        sinks.publish({"digest": reports.daily_digest(feed, run)}, target, run)
    got = spark.read.parquet(f"{target}/digest")
    assert got.count() == 2 and got.select("run_date").distinct().count() == 2


def test_metric_history_upsert_twice(spark, small, sf0001, tmp_path):
    feed, msgs, _ = small
    table = str(tmp_path / "h")
    jobs.store_history(logs.read_history(spark, f"{sf0001}/metric_history.parquet"), table)
    as_of = dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
    once = jobs.metric_history_upsert_job(spark, feed, msgs, table, as_of).cache()
    once.count()
    twice = jobs.metric_history_upsert_job(spark, feed, msgs, table, as_of)
    assert same(once, twice)
    fresh = once.join(jobs.monitoring.interval_metrics(feed, msgs, as_of, None).select("bucket"), "bucket", "left_semi")
    assert fresh.groupBy("bucket").count().where("count > 1").count() == 0


def test_csv_round_trip(spark, small, tmp_path):
    feed, _, _ = small
    kpis = reports.daily_feed_kpis(feed, "2025-04-07")
    sinks.export_csv(kpis, str(tmp_path / "csv"))
    lines = "".join(open(p).read() for p in sorted((tmp_path / "csv").glob("*.csv"))).splitlines()
    assert lines[0] == "event_date,likes,views,ctr,dau"
    assert same(sinks.read_csv(spark, str(tmp_path / "csv"), jobs.KPI_SCHEMA), kpis)



def test_product_report_publishes_six_datasets_once(spark, small, tmp_path):
    feed, msgs, _ = small
    out = str(tmp_path / "report")
    first = jobs.product_report_job(spark, feed, msgs, "2025-04-07", out).cache()
    first.count()
    jobs.product_report_job(spark, feed, msgs, "2025-04-07", out)
    jobs.product_report_job(spark, feed, msgs, "2025-04-06", out)
    names = ["daily_product_kpis", "new_users", "weekly_audience", "top_posts", "top_cities", "traffic_by_source"]
    for name in names:
        runs = spark.read.parquet(f"{out}/{name}")
        assert {r.run_date for r in runs.select("run_date").distinct().collect()} == \
            {dt.date(2025, 4, 7), dt.date(2025, 4, 6)}
    again = jobs.read_published(spark, out, "daily_product_kpis", dt.date(2025, 4, 7))
    assert same(first, again.select(*first.columns))
    assert same(first, reports.daily_product_kpis(feed, msgs, "2025-04-07"))


def test_feed_digest_job_outputs(spark, small, tmp_path):
    feed, _, _ = small
    out = str(tmp_path / "digest")
    kpis = jobs.feed_digest_job(spark, feed, "2025-04-07", out)
    assert same(kpis, reports.daily_feed_kpis(feed, "2025-04-07"))
    files = sorted((tmp_path / "digest" / "csv" / "run_date=2025-04-07").glob("*.csv"))
    lines = "".join(p.read_text() for p in files).splitlines()
    assert lines[0] == "event_date,likes,views,ctr,dau"
    days = [line.split(",")[0] for line in lines[1:]]
    assert days == sorted(days) and len(days) == kpis.count()
    digest = jobs.read_published(spark, out, "digest", dt.date(2025, 4, 7)).collect()
    assert len(digest) == 1 and digest[0].event_date == dt.date(2025, 4, 6)


def test_csv_null_ctr_is_an_empty_field(spark, tmp_path):
    from .helpers import feed_rows
    feed = feed_rows(spark, [(1, 1, "like", "2025-04-05 10:00:00", 0, 20, "c", "iOS", "ads", 1),
                             (2, 1, "view", "2025-04-06 10:00:00", 0, 20, "c", "iOS", "ads", 1)])
    kpis = reports.daily_feed_kpis(feed, "2025-04-07")
    sinks.export_csv(kpis, str(tmp_path / "csv"))
    lines = "".join(p.read_text() for p in sorted((tmp_path / "csv").glob("*.csv"))).splitlines()
    assert lines[1] == "2025-04-05,1,0,,1"
    back = {r.event_date: r.ctr for r in sinks.read_csv(spark, str(tmp_path / "csv"), jobs.KPI_SCHEMA).collect()}
    assert back == {dt.date(2025, 4, 5): None, dt.date(2025, 4, 6): 0.0}


def test_ab_test_job_has_each_single_test(spark, sf0001, tmp_path):
    from feedlens.operators import experiments
    feed = logs.read_feed(spark, f"{sf0001}/feed_actions.parquet")
    rows = {r.test: r for r in jobs.ab_test_job(spark, feed, str(tmp_path), n_bootstrap=20).collect()}
    assert set(rows) == {"ctr_welch", "smoothed_welch", "ctr_mann_whitney", "bucket_welch", "bucket_mann_whitney"}
    units = experiments.experiment_units(feed, "2025-03-24", "2025-03-30", [1, 2])
    buckets = {r.test: r for r in experiments.bucket_tests(units, 1, 2).collect()}
    for name in ("welch", "mann_whitney"):
        assert abs(rows[f"bucket_{name}"].p_value - buckets[name].p_value) < 1e-9
    assert abs(rows["ctr_welch"].p_value - experiments.welch_ttest(units, "ctr", 1, 2).first().p_value) < 1e-9
    assert abs(rows["smoothed_welch"].p_value - experiments.smoothed_ttest(units, 1, 2).first().p_value) < 1e-9
    assert spark.read.parquet(f"{tmp_path}/bootstrap").count() == 40


def test_writing_a_day_without_rows_clears_it(spark, sf0001, tmp_path):
    from feedlens.sources import sinks
    from feedlens.sources.schemas import SLICE_SCHEMA
    slices = logs.read_slices(spark, f"{sf0001}/slice_daily.parquet")
    days = [r[0] for r in slices.select("event_date").distinct().orderBy("event_date").limit(2).collect()]
    for day in days:
        sinks.write_daily(slices, str(tmp_path / "t"), day)
    sinks.write_daily(slices.limit(0), str(tmp_path / "t"), days[0])
    kept = sinks.read_partitioned(spark, str(tmp_path / "t"), SLICE_SCHEMA)
    assert [r[0] for r in kept.select("event_date").distinct().collect()] == [days[1]]


def test_cumulative_tests_have_every_day(spark, sf0001):
    from feedlens.operators import experiments
    feed = logs.read_feed(spark, f"{sf0001}/feed_actions.parquet")
    rows = experiments.cumulative_ab_tests(feed, "2025-03-01", "2025-03-04", 1, 2).collect()
    assert len(rows) == 8
    assert all(r.n_a == r.n_b == 0 and r.p_value is None for r in rows if r.through.day < 3)
    assert all(r.n_a > 0 for r in rows if r.through.day == 4)


def test_drawing_plans_have_no_cartesian_product(spark, sf0001):
    from feedlens.operators import experiments, resampling
    feed = logs.read_feed(spark, f"{sf0001}/feed_actions.parquet")
    units = experiments.experiment_units(feed, "2025-03-17", "2025-03-23", [2, 3])
    tests = resampling.aa_resample_tests(units, 2, 3, 50, 20)
    assert "CartesianProduct" not in tests._jdf.queryExecution().executedPlan().toString()
    assert tests.count() == 50


def test_cleaning_a_clean_log_changes_nothing(spark, small, tmp_path):
    feed, msgs, _ = small
    jobs.log_cleanup_job(spark, {"feed": feed, "messenger": msgs}, str(tmp_path / "a")).count()
    clean = {name: spark.read.parquet(str(tmp_path / "a" / name)) for name in ("feed", "messenger")}
    assert clean["feed"].columns == feed.columns and same(clean["feed"], feed.distinct())
    again = jobs.log_cleanup_job(spark, clean, str(tmp_path / "b"))
    assert again.where("repeated_rows <> 0").count() == 0 and again.count() > 0
    assert same(spark.read.parquet(str(tmp_path / "b" / "messenger")), clean["messenger"])


def test_a_rerun_replaces_the_alerts_and_their_series(spark, small, tmp_path):
    feed, msgs, _ = small
    out = str(tmp_path / "alerts")
    jobs.alert_job(spark, feed, msgs, "2025-04-02 14:15:00", out)
    found = jobs.alert_job(spark, feed, msgs, "2025-04-02 14:15:00", out)
    alerts = {r.metric: r for r in found["alerts"].collect()}
    latest = {r.metric: r for r in found["series"].where("is_latest").collect()}
    assert set(alerts) == set(latest) and all(latest[m].value == alerts[m].value for m in alerts)
    assert found["series"].groupBy("metric", "bucket").count().where("count > 1").count() == 0


def test_catalog_job_creates_and_replaces_only_its_day(spark, small, tmp_path):
    feed, msgs, _ = small
    for database in ("clicks", "slices"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / database}'")
    feed.write.saveAsTable("clicks.feed_actions")
    msgs.write.saveAsTable("clicks.message_actions")
    for as_of in ("2025-04-06", "2025-04-07", "2025-04-07"):
        table = jobs.catalog_slices_job(spark, "clicks", "slices.daily", as_of)
    want = etl.daily_slices(feed, msgs, dt.date(2025, 4, 5)).union(etl.daily_slices(feed, msgs, dt.date(2025, 4, 6)))
    assert same(table, want.select(*table.columns)) and table.count() == want.count()
    spark.sql("DROP DATABASE clicks CASCADE")
    spark.sql("DROP DATABASE slices CASCADE")
