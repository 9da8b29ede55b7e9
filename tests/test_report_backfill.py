"""Backfilled reports equal those made on their own dates and are released as a whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import report_runs, reports
from feedlens.plans import jobs
from feedlens.sources import logs, releases

FIRST, LAST = dt.date(2025, 3, 4), dt.date(2025, 4, 7)


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return logs.read_feed(spark, f"{sf0001}/feed_actions.parquet"), logs.read_messages(spark, f"{sf0001}/message_actions.parquet")


def rows(df):
    return sorted((str(r.run_date), r.dataset, r.item, r.measure, None if r.value is None else round(r.value, 9)) for r in df.collect())


def test_stopped_backfill_equals_single_reports(spark, small, tmp_path):
    feed, messages = small
    out = str(tmp_path / "reports")
    jobs.report_backfill_job(spark, feed, messages, out, FIRST, LAST, dates_per_batch=20, max_batches=1)
    assert len(releases.released(spark, out)) == 20
    found = rows(jobs.report_backfill_job(spark, feed, messages, out, FIRST, LAST))
    for run in (FIRST, dt.date(2025, 3, 24), LAST):
        alone = {"daily_product_kpis": reports.daily_product_kpis(feed, messages, run), "new_users": reports.new_users(feed, messages, run),
                 "weekly_audience": reports.weekly_audience(feed, run), "top_posts": reports.top_posts(feed, run),
                 "top_cities": reports.top_cities(feed, run), "traffic_by_source": reports.traffic_by_source(feed, messages, run)}
        want = rows(report_runs.long_form({name: df.withColumn("run_date", F.lit(run)) for name, df in alone.items()}))
        assert [r for r in found if r[0] == str(run)] == want


def test_weekly_audience_of_windows_that_cut_weeks(spark, small):
    feed, _ = small
    runs = [dt.date(2025, 3, 18) + dt.timedelta(days=i) for i in range(9)]
    found = report_runs.weekly_audience(feed, runs, days=10).collect()
    for run in runs[::4]:
        want = {tuple(r) for r in reports.weekly_audience(feed, run, days=10).collect()}
        assert {(r.week, r.new, r.retained, r.gone) for r in found if r.run_date == run} == want


def test_readers_see_whole_releases(spark, tmp_path):
    out, run = str(tmp_path / "out"), dt.date(2025, 4, 1)

    def table(value):
        return spark.createDataFrame([(run, value)] if value else [], "run_date date, n int")

    def seen():
        schema = table(1).drop("run_date").schema
        return {name: [r.n for r in df.collect()] for name, df in releases.read_released(spark, out, {"a": schema, "b": schema}).items()}

    releases.release({"a": table(1), "b": table(2)}, out, [run])
    broken = table(4).withColumn("n", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        releases.release({"a": table(3), "b": broken}, out, [run])
    assert seen() == {"a": [1], "b": [2]}
    releases.release({"a": table(5), "b": table(None)}, out, [run])
    assert seen() == {"a": [5], "b": []}
