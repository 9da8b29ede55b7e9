"""Streams equal their batch counterparts, also when input arrives in parts and after a restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import etl, monitoring, reports
from feedlens.plans import jobs
from feedlens.sources import logs, workspace
from feedlens.sources.schemas import HISTORY_SCHEMA
from feedlens.streaming import jobs as S


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return logs.read_feed(spark, f"{sf0001}/feed_actions.parquet"), \
        logs.read_messages(spark, f"{sf0001}/message_actions.parquet")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_write(df, folder, cut):
    """Write the rows before and after ``cut`` as two files, the later one only after the first run."""
    early, late = df.where(F.col("time") < F.lit(cut)), df.where(F.col("time") >= F.lit(cut))
    early.coalesce(1).write.mode("append").parquet(folder)
    return late


def test_closed_buckets_equal_batch(spark, small, tmp_path):
    feed, msgs = small
    feed.write.parquet(f"{tmp_path}/f")
    msgs.write.parquet(f"{tmp_path}/m")
    out = S.stream_interval_metrics(spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/sink", f"{tmp_path}/cp")
    w = min(feed.agg(F.max("time")).first()[0], msgs.agg(F.max("time")).first()[0]) - dt.timedelta(minutes=15)
    batch = monitoring.interval_metrics(feed, msgs, "2025-04-08", None) \
        .where(F.col("bucket") + F.expr("INTERVAL 15 MINUTES") <= F.lit(w))
    assert same(out, batch)
    again = S.stream_interval_metrics(spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/sink", f"{tmp_path}/cp")
    assert again.count() == out.count()


def test_closed_buckets_across_restart(spark, small, tmp_path):
    feed, msgs = small
    cut = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)
    f_late = split_write(feed, f"{tmp_path}/f", cut)
    m_late = split_write(msgs, f"{tmp_path}/m", cut)
    args = (spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/sink", f"{tmp_path}/cp")
    S.stream_interval_metrics(*args)
    f_late.coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")
    m_late.coalesce(1).write.mode("append").parquet(f"{tmp_path}/m")
    out = S.stream_interval_metrics(*args)
    assert out.groupBy("bucket").count().where("count > 1").count() == 0
    w = min(feed.agg(F.max("time")).first()[0], msgs.agg(F.max("time")).first()[0]) - dt.timedelta(minutes=15)
    batch = monitoring.interval_metrics(feed, msgs, "2025-04-08", None) \
        .where(F.col("bucket") + F.expr("INTERVAL 15 MINUTES") <= F.lit(w))
    dropped_window = (F.col("bucket") >= F.lit(cut - dt.timedelta(minutes=30))) & (F.col("bucket") < F.lit(cut))
    assert same(out.where(~dropped_window), batch.where(~dropped_window))


def test_daily_kpis_with_late_rows(spark, small, tmp_path):
    feed, _ = small
    late = feed.where(F.hash("user_id", "time") % 5 == 0)
    feed.exceptAll(late).coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")
    args = (spark, f"{tmp_path}/f", f"{tmp_path}/kpis", f"{tmp_path}/state", f"{tmp_path}/cp")
    S.stream_daily_kpis(*args)
    late.coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")
    out = S.stream_daily_kpis(*args)
    assert same(out, reports.daily_feed_kpis(feed, "2025-04-08", 60))


def test_slices_stream_with_late_rows(spark, small, tmp_path):
    feed, msgs = small
    lf, lm = feed.where(F.hash("user_id", "time") % 4 == 0), msgs.where(F.hash("user_id", "time") % 4 == 0)
    feed.exceptAll(lf).coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")
    msgs.exceptAll(lm).coalesce(1).write.mode("append").parquet(f"{tmp_path}/m")
    args = (spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/table", f"{tmp_path}/state", f"{tmp_path}/cp")
    S.stream_slices(*args)
    lf.coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")
    lm.coalesce(1).write.mode("append").parquet(f"{tmp_path}/m")
    out = S.stream_slices(*args)
    assert same(out, etl.slices_history(feed, msgs))


def test_alerts_stream_equals_batch_over_all_rows_when_rows_arrive_late(spark, small, sf0001, tmp_path):
    from feedlens.plans import jobs
    feed, msgs = small
    stored = logs.read_history(spark, f"{sf0001}/metric_history.parquet")
    jobs.store_history(stored, f"{tmp_path}/history")
    args = (spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/history", f"{tmp_path}/alerts", f"{tmp_path}/state", f"{tmp_path}/cp")
    late = F.hash("user_id", "time") % 3 == 0
    for part in (~late, late):  # a restart between the two
        feed.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")
        msgs.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/m")
        alerts = S.stream_alerts(*args)
    produced = monitoring.interval_metrics(feed, msgs, "2025-04-08", None)
    history = stored.join(produced, "bucket", "left_anti").unionByName(produced)
    assert same(jobs.read_history_table(spark, f"{tmp_path}/history"), history.select(*stored.columns))
    expected = monitoring.anomaly_history(history, monitoring.METRICS, 3.0).join(produced, "bucket", "left_semi")
    keys = [{(r.bucket, r.metric, r.direction, round(r.value, 6)) for r in rows.collect()} for rows in (alerts, expected)]
    assert keys[0] == keys[1] and alerts.count() == len(keys[0]) > 0


def test_history_is_restored_from_the_stored_days(spark, small, sf0001, tmp_path):
    """The job dies after storing the merged days and losing the partition it was replacing."""
    from feedlens.plans import jobs
    table, merged = f"{tmp_path}/history", f"{tmp_path}/merged"
    stored = logs.read_history(spark, f"{sf0001}/metric_history.parquet")
    jobs.store_history(stored, table)
    fresh = stored.limit(1)
    jobs.upsert_history(spark, table, fresh, merged)
    whole = [tuple(r) for r in jobs.read_history_table(spark, table).orderBy("bucket").collect()]
    spark.read.parquet(merged).limit(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("bucket_date").parquet(table)
    assert jobs.read_history_table(spark, table).count() < len(whole)
    jobs.upsert_history(spark, table, fresh, merged)
    assert [tuple(r) for r in jobs.read_history_table(spark, table).orderBy("bucket").collect()] == whole


def test_streams_over_logs_without_rows(spark, small, tmp_path):
    feed, msgs = small
    feed.limit(0).write.parquet(f"{tmp_path}/f")
    msgs.limit(0).write.parquet(f"{tmp_path}/m")
    assert S.stream_daily_kpis(spark, f"{tmp_path}/f", f"{tmp_path}/kpis", f"{tmp_path}/s1", f"{tmp_path}/c1").count() == 0
    feed.limit(50).coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")  # no message has arrived yet
    out = S.stream_slices(spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/slices", f"{tmp_path}/s2", f"{tmp_path}/c2")
    assert out.agg(F.sum("views") + F.sum("likes")).first()[0] == 3 * 50


@pytest.mark.parametrize("late_after_base", [False, True])
def test_slices_stream_with_settled_profile_base(spark, small, tmp_path, late_after_base):
    feed, msgs = small
    cut = F.lit(dt.datetime(2025, 3, 25, tzinfo=dt.timezone.utc))
    args = (spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/table", f"{tmp_path}/state", f"{tmp_path}/cp", 3)
    parts = [(feed.where(F.col("time") < cut), msgs.where(F.col("time") < cut)),
             (feed.where(F.col("time") >= cut), msgs.where(F.col("time") >= cut))]
    if late_after_base:
        old = F.col("time") < F.lit(dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc))
        mid = F.col("time") < F.lit(dt.datetime(2025, 3, 30, tzinfo=dt.timezone.utc))
        parts = [(parts[0][0].where(~old), parts[0][1].where(~old)),
                 (parts[1][0].where(mid), parts[1][1].where(mid)),
                 (feed.where(old), msgs.where(old)),
                 (parts[1][0].where(~mid), parts[1][1].where(~mid))]
    for f_part, m_part in parts:
        f_part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/f")
        m_part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/m")
        out = S.stream_slices(*args)
    assert same(out, etl.slices_history(feed, msgs))


def test_only_users_of_open_buckets_are_kept_for_the_next_batch(spark, small, tmp_path):
    feed, msgs = small
    feed.write.parquet(f"{tmp_path}/f")
    msgs.write.parquet(f"{tmp_path}/m")
    out = S.stream_interval_metrics(spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/sink", f"{tmp_path}/cp")
    kept = spark.read.parquet(f"{tmp_path}/cp/open/0").select("bucket").distinct()
    assert out.join(kept, "bucket").count() == 0 and 0 < kept.count() < 100


def test_user_counts_are_not_grouped_before_they_are_dealt(spark, small, monkeypatch, tmp_path):
    feed, msgs = small
    feed.write.parquet(f"{tmp_path}/f")
    msgs.write.parquet(f"{tmp_path}/m")
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(S, "ROWS_PER_TASK", 100)
    old = spark.createDataFrame([(dt.datetime(2020, 1, 1), 1, 1, 1.0, 1, 1)], HISTORY_SCHEMA)
    jobs.store_history(old, f"{tmp_path}/history")
    S.stream_alerts(spark, f"{tmp_path}/f", f"{tmp_path}/m", f"{tmp_path}/history", f"{tmp_path}/alerts", f"{tmp_path}/state", f"{tmp_path}/cp")
    parts = spark.read.parquet(f"{tmp_path}/state/bucket_users")
    largest = parts.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 400 < parts.count() / 5
    expected = old.unionByName(monitoring.interval_metrics(feed, msgs, "2025-04-08", None))
    assert same(jobs.read_history_table(spark, f"{tmp_path}/history"), expected)
