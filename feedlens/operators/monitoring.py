"""Fifteen-minute metrics of both logs and three-sigma alerts on them.

The metric series has one row per 15-minute bucket, so it grows with the time span and not with
the data volume; the per-metric windows that score it are therefore cheap. Building the series
is the heavy part: both logs are stacked and aggregated twice, first per (bucket, user) with
partial aggregation before the shuffle, then per bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_action, floor_instant, floor_time, ratio, time_between

METRICS = ["views", "likes", "ctr", "msg_users", "feed_only_users"]
FEED_METRICS = ["views", "likes", "ctr"]
BASELINE_SECONDS = (225 * 60, 15 * 60)
TOLERANCE = 1e-9


def interval_window(as_of, lookback_minutes: int | None = 240, every: int = 15):
    """[first, end) bucket bounds of a run at ``as_of``: only closed buckets count."""
    end = floor_instant(as_of, every)
    start = None if lookback_minutes is None else end - dt.timedelta(minutes=lookback_minutes)
    return start, end


def bucket_metrics(user_buckets: DataFrame) -> DataFrame:
    """Per-bucket metrics from per-(bucket, user) rows with views, likes, has_feed, has_msg."""
    return (user_buckets.groupBy("bucket")
            .agg(F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"),
                 F.count_if(F.col("has_msg")).alias("msg_users"),
                 F.count_if(F.col("has_feed") & ~F.col("has_msg")).alias("feed_only_users"))
            .select("bucket", "views", "likes", ratio("likes", "views").alias("ctr"),
                    "msg_users", "feed_only_users"))


def tag_activity(feed: DataFrame, messages: DataFrame, bucket_col) -> DataFrame:
    """Both logs as (bucket, user_id, action); senders are tagged 'msg', receivers play no part."""
    return (feed.select(bucket_col("time").alias("bucket"), "user_id", "action")
            .unionByName(messages.select(bucket_col("time").alias("bucket"), "user_id",
                                         F.lit("msg").alias("action"))))


def per_user_bucket(tagged: DataFrame) -> DataFrame:
    return (tagged.groupBy("bucket", "user_id")
            .agg(count_action("view").alias("views"), count_action("like").alias("likes"),
                 F.max(F.col("action") == "msg").alias("has_msg"),
                 F.max(F.col("action") != "msg").alias("has_feed")))


def interval_metrics(feed: DataFrame, messages: DataFrame, as_of, lookback_minutes: int | None = 240,
                     every: int = 15, fill_gaps: bool = False) -> DataFrame:
    """Closed buckets of [floor(as_of) - lookback, floor(as_of)): views, likes, ctr, msg_users and
    feed_only_users (users with a feed row and no sent message in the bucket).

    Empty buckets are absent unless ``fill_gaps``, which adds every bucket from the window's
    first (or, without a lookback, the first bucket with data) to the last closed one, with zero
    counts and NULL ctr.
    """
    start, end = interval_window(as_of, lookback_minutes, every)
    f = feed.where(time_between("time", start, end))
    m = messages.where(time_between("time", start, end))
    series = bucket_metrics(per_user_bucket(tag_activity(f, m, lambda c: floor_time(c, every))))
    if not fill_gaps:
        return series
    spark = feed.sparkSession
    last = end - dt.timedelta(minutes=every)
    if start is not None:
        grid = spark.range(0, int((end - start).total_seconds() // (every * 60))).select(
            (F.lit(start) + F.make_dt_interval(mins=F.col("id") * every)).alias("bucket"))
    else:
        grid = (series.agg(F.min("bucket").alias("lo"))
                .select(F.explode(F.sequence("lo", F.lit(last), F.expr(f"INTERVAL {every} MINUTES"))).alias("bucket")))
    z = F.lit(0).cast("long")
    return (grid.join(series, "bucket", "left")
            .select("bucket", *[F.coalesce(c, z).alias(c) for c in ["views", "likes"]],
                    "ctr", *[F.coalesce(c, z).alias(c) for c in ["msg_users", "feed_only_users"]]))


def sigma_bounds(series: DataFrame, metrics=METRICS, k: float = 3.0, keys=()) -> DataFrame:
    """Per bucket and metric, mean +- k sample deviations of that metric's non-null values in the
    buckets 225 to 15 minutes earlier. Fewer than two values give NULL bounds.

    ``keys`` are segment columns; each segment has its own baseline.
    """
    keys = list(keys)
    long = series.unpivot(keys + ["bucket"], [F.col(m).cast("double").alias(m) for m in metrics],
                          "metric", "value") if metrics else series
    w = (Window.partitionBy(*keys, "metric").orderBy(F.unix_seconds("bucket"))
         .rangeBetween(-BASELINE_SECONDS[0], -BASELINE_SECONDS[1]))
    n, mean, sd = F.count("value").over(w), F.avg("value").over(w), F.stddev_samp("value").over(w)
    return (long.withColumns({"_n": n, "_mean": mean, "_sd": sd})
            .select(*keys, "bucket", "metric", "value",
                    F.when(F.col("_n") >= 2, F.col("_mean") - k * F.col("_sd")).alias("lower"),
                    F.when(F.col("_n") >= 2, F.col("_mean") + k * F.col("_sd")).alias("upper")))


def score(bounds: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep the rows strictly outside their bounds (beyond a 1e-9 relative tolerance), with
    direction and deviation past the broken bound in percent (NULL when that bound is 0)."""
    v, lo, hi = F.col(value_col), F.col("lower"), F.col("upper")
    up = v > hi + TOLERANCE * F.greatest(F.abs(hi), F.lit(1.0))
    down = v < lo - TOLERANCE * F.greatest(F.abs(lo), F.lit(1.0))
    fired = bounds.where(v.isNotNull() & lo.isNotNull() & hi.isNotNull() & (up | down))
    broken = F.when(up, hi).otherwise(lo)
    return fired.withColumns({
        "direction": F.when(up, "up").otherwise("down"),
        "deviation_pct": F.bround(F.try_divide(F.abs(v - broken), F.abs(broken)) * 100.0, 2),
    })


def _alert_message() -> F.Column:
    return F.format_string(
        "Alert on %s at %s: value %s is %s its bounds [%s, %s], deviation %s%%",
        F.col("metric"), F.date_format("bucket", "yyyy-MM-dd HH:mm"),
        F.format_number("value", 4), F.when(F.col("direction") == "up", "above").otherwise("below"),
        F.format_number("lower", 4), F.format_number("upper", 4),
        F.coalesce(F.format_number("deviation_pct", 2), F.lit("n/a")))


def detect_anomalies(series: DataFrame, metrics=METRICS, k: float = 3.0) -> DataFrame:
    """Alerts on the latest bucket of ``series`` only, one row per firing metric."""
    bounds = sigma_bounds(series, metrics, k)
    latest = series.agg(F.max("bucket").alias("latest"))
    last = bounds.join(F.broadcast(latest), F.col("bucket") == F.col("latest")).drop("latest")
    return (score(last)
            .select("bucket", "metric", "value", "lower", "upper", "direction", "deviation_pct")
            .withColumn("message", _alert_message()))


def alert_series(series: DataFrame, alerts: DataFrame, metrics=METRICS) -> DataFrame:
    """The whole series of each metric in ``alerts`` (at most one row per metric), with the bounds its latest value broke."""
    long = series.unpivot(["bucket"], [F.col(m).cast("double").alias(m) for m in metrics], "metric", "value")
    fired = alerts.select("metric", F.col("bucket").alias("_latest"), "lower", "upper")
    return (long.join(F.broadcast(fired), "metric")
            .select("metric", "bucket", "value", "lower", "upper", (F.col("bucket") == F.col("_latest")).alias("is_latest")))


def anomaly_history(series: DataFrame, metrics=METRICS, k: float = 3.0) -> DataFrame:
    """The alerts successive scheduled runs would raise: every bucket scored on its baseline."""
    return (score(sigma_bounds(series, metrics, k))
            .select("bucket", "metric", "value", "lower", "upper", "direction", "deviation_pct"))


def segment_series(feed: DataFrame, dims=("os", "source"), every: int = 15) -> DataFrame:
    """Per (dimension, value, bucket): feed views, likes and ctr; a null value is 'unknown'."""
    stacked = feed.select(
        floor_time("time", every).alias("bucket"), "action",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"),
                                     F.coalesce(F.col(d).cast("string"), F.lit("unknown")).alias("value"))
                            for d in dims])).alias("seg"))
    return (stacked.groupBy(F.col("seg.dimension").alias("dimension"), F.col("seg.value").alias("value"), "bucket")
            .agg(count_action("view").alias("views"), count_action("like").alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


def segment_anomaly_history(feed: DataFrame, dims=("os", "source"), k: float = 3.0) -> DataFrame:
    """Three-sigma alerts on views, likes and ctr of each segment's own 15-minute series."""
    series = segment_series(feed, dims).withColumnRenamed("value", "segment")
    bounds = sigma_bounds(series, FEED_METRICS, k, keys=["dimension", "segment"])
    return (score(bounds)
            .select("dimension", F.col("segment").alias("value"), "bucket", "metric",
                    F.col("value").alias("metric_value"), "lower", "upper", "direction", "deviation_pct"))
