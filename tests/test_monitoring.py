"""Three-sigma rule, bucket boundaries, gap filling and the zero-bound case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import monitoring as M

from .helpers import empty_messages, feed_rows, message_rows


def series(spark, values, start="2025-01-01 00:00:00", metric="views"):
    t0 = dt.datetime.fromisoformat(start)
    rows = [(t0 + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"bucket timestamp, {metric} double")


def test_bounds_from_previous_buckets(spark):
    b = M.sigma_bounds(series(spark, [8, 10, 12, 20]), ["views"]).orderBy("bucket").collect()
    assert b[0].lower is None and b[1].lower is None
    assert (b[3].lower, b[3].upper) == (pytest.approx(4.0), pytest.approx(16.0))


@pytest.mark.parametrize("value,direction,pct", [(16, None, None), (4, None, None), (20, "up", 25.0), (3, "down", 25.0)])
def test_strictly_outside_fires(spark, value, direction, pct):
    a = M.detect_anomalies(series(spark, [8, 10, 12, value]), ["views"]).collect()
    if direction is None:
        assert a == []
    else:
        assert [(r.direction, r.deviation_pct) for r in a] == [(direction, pct)]


def test_zero_baseline_fires_with_null_deviation(spark):
    a = M.detect_anomalies(series(spark, [0, 0, 0, 1]), ["views"]).collect()
    assert [(r.direction, r.deviation_pct) for r in a] == [("up", None)]


def test_baseline_is_225_minutes(spark):
    vals = [100] * 4 + [10, 12, 8, 10, 11, 9, 10, 12, 8, 10, 11, 9, 10, 12, 8] + [10]
    b = M.sigma_bounds(series(spark, vals), ["views"]).orderBy("bucket").collect()
    last = b[-1]
    base = vals[-16:-1]
    mean = sum(base) / 15
    assert last.upper > mean and last.lower < mean
    assert last.upper - mean == pytest.approx(mean - last.lower)


def test_interval_metrics_closed_buckets_and_feed_only(spark):
    feed = feed_rows(spark, [
        (1, 10, "view", "2025-04-02 14:20:00", 0, 30, "a", "iOS", "ads", 1),
        (1, 10, "like", "2025-04-02 14:21:00", 0, 30, "a", "iOS", "ads", 1),
        (2, 10, "view", "2025-04-02 14:22:00", 0, 30, "a", "iOS", "ads", 1),
        (3, 11, "view", "2025-04-02 14:45:00", 0, 30, "a", "iOS", "ads", 1),
        (4, 11, "view", "2025-04-02 10:44:59", 0, 30, "a", "iOS", "ads", 1),
    ])
    msgs = message_rows(spark, [(1, 9, "2025-04-02 14:25:00", 0, 30, "a", "iOS", "ads"),
                                (5, 1, "2025-04-02 14:26:00", 0, 30, "a", "iOS", "ads")])
    rows = M.interval_metrics(feed, msgs, "2025-04-02 14:52:00", 240).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.bucket == dt.datetime(2025, 4, 2, 14, 15)
    assert (r.views, r.likes, r.ctr, r.msg_users, r.feed_only_users) == (2, 1, 0.5, 2, 1)


def test_outage_alerts_only_with_filled_gaps(spark):
    rows = []
    for i in range(16):
        t = dt.datetime(2025, 4, 2, 10, 45) + dt.timedelta(minutes=15 * i)
        for u in range(20 + (i % 3)):
            rows.append((u, 1, "view", t.isoformat(sep=" "), 0, 30, "a", "iOS", "ads", 1))
    feed = feed_rows(spark, rows)
    as_of = "2025-04-02 15:00:00"
    plain = M.detect_anomalies(M.interval_metrics(feed, empty_messages(spark), as_of, 240)).collect()
    assert all(r.bucket == dt.datetime(2025, 4, 2, 14, 30) for r in plain)
    assert not [r for r in plain if r.metric == "views"]
    filled = M.detect_anomalies(M.interval_metrics(feed, empty_messages(spark), as_of, 240, fill_gaps=True)).collect()
    views = [r for r in filled if r.metric == "views"]
    assert views and views[0].bucket == dt.datetime(2025, 4, 2, 14, 45) and views[0].direction == "down"


def test_alert_series_carries_the_broken_bounds(spark):
    values = series(spark, [8, 10, 12, 20]).withColumn("likes", F.lit(1.0))
    alerts = M.detect_anomalies(values, ["views", "likes"])
    rows = M.alert_series(values, alerts, ["views", "likes"]).orderBy("bucket").collect()
    assert [(r.metric, r.value, r.is_latest) for r in rows] == [("views", v, v == 20) for v in (8, 10, 12, 20)]
    assert all((r.lower, r.upper) == (pytest.approx(4.0), pytest.approx(16.0)) for r in rows)


def test_segments_have_own_baselines(spark):
    rows = []
    for i in range(10):
        t = (dt.datetime(2025, 4, 2, 0, 0) + dt.timedelta(minutes=15 * i)).isoformat(sep=" ")
        n_ios = 10 + (i % 2) if i < 9 else 40
        rows += [(u, 1, "view", t, 0, 30, "a", "iOS", "ads", 1) for u in range(n_ios)]
        rows += [(100 + u, 1, "view", t, 0, 30, "a", None, "ads", 1) for u in range(5 + (i % 2))]
    out = M.segment_anomaly_history(feed_rows(spark, rows)).where(F.col("metric") == "views").collect()
    assert {(r.dimension, r.value) for r in out} == {("os", "iOS"), ("source", "ads")}
