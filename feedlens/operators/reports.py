"""Daily product reports over the feed and messenger logs.

Each report takes the logs as DataFrames and an ``as_of`` date (the run day; "yesterday" is
``as_of - 1``). Time filters are timestamp ranges so they reach the parquet scan. Distinct counts
are exact unless ``exact=False``, which switches to HyperLogLog++ with ``rsd`` relative error.
Repeated rows count as rows but never as extra users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, count_action, monday, ratio, time_in_days, utc_date

APPROX_RSD = 0.01


def _distinct(col: str, exact: bool, rsd: float = APPROX_RSD) -> Column:
    return F.count_distinct(col) if exact else F.approx_count_distinct(col, rsd)


def daily_feed_kpis(feed: DataFrame, as_of, days: int = 7, exact: bool = True,
                    rsd: float = APPROX_RSD) -> DataFrame:
    """Per day in [as_of - days, as_of): likes, views, ctr = likes/views and distinct users (dau)."""
    end = as_date(as_of)
    rows = feed.where(time_in_days("time", end - dt.timedelta(days=days), end))
    return (rows.groupBy(utc_date("time").alias("event_date"))
            .agg(count_action("like").alias("likes"), count_action("view").alias("views"),
                 _distinct("user_id", exact, rsd).alias("dau"))
            .select("event_date", "likes", "views", ratio("likes", "views").alias("ctr"), "dau"))


def daily_digest(feed: DataFrame, as_of) -> DataFrame:
    """Yesterday's KPI row with CTR rounded half-to-even to 4 places and a text message.

    Empty when yesterday has no feed rows.
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    kpis = daily_feed_kpis(feed, day + dt.timedelta(days=1), days=1)
    ctr4 = F.bround("ctr", 4)
    message = F.format_string(
        "Feed on %s: DAU %d, views %d, likes %d, CTR %s",
        F.date_format("event_date", "yyyy-MM-dd"), F.col("dau"), F.col("views"), F.col("likes"),
        F.coalesce(F.format_number(ctr4, 4), F.lit("n/a")))
    return kpis.select("event_date", "likes", "views", ctr4.alias("ctr"), "dau", message.alias("message"))


def daily_product_kpis(feed: DataFrame, messages: DataFrame, as_of, days: int = 28,
                       exact: bool = True, rsd: float = APPROX_RSD) -> DataFrame:
    """Per day in [as_of - days, as_of) with a row in either log: feed and messenger KPIs.

    Both sides are aggregated to one row per day before the outer join, so the join moves at
    most ``days`` rows per side.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    fd = (feed.where(time_in_days("time", start, end))
          .groupBy(utc_date("time").alias("event_date"))
          .agg(_distinct("user_id", exact, rsd).alias("feed_users"),
               count_action("view").alias("views"), count_action("like").alias("likes"),
               _distinct("post_id", exact, rsd).alias("post_count")))
    md = (messages.where(time_in_days("time", start, end))
          .groupBy(utc_date("time").alias("event_date"))
          .agg(_distinct("user_id", exact, rsd).alias("msg_users"), F.count(F.lit(1)).alias("messages")))
    j = fd.join(md, "event_date", "full")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in
         ["feed_users", "views", "likes", "post_count", "msg_users", "messages"]}
    return (j.select("event_date", *[v.alias(k) for k, v in z.items()])
            .select("event_date", "feed_users", "views", "likes",
                    ratio("likes", "views").alias("ctr"),
                    ratio("views", "feed_users").alias("mean_views"),
                    ratio("likes", "feed_users").alias("mean_likes"),
                    "post_count", ratio("post_count", "feed_users").alias("mean_post"),
                    "msg_users", "messages", ratio("messages", "msg_users").alias("mean_messages")))


def new_users(feed: DataFrame, messages: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Users whose first day in a product falls in [as_of - days, as_of], per day and product.

    The first day is taken over all history through as_of, so this filter must stay after the
    per-user minimum; the minimum is partially aggregated before the shuffle.
    """
    end = as_date(as_of) + dt.timedelta(days=1)
    start = as_date(as_of) - dt.timedelta(days=days)
    acts = (feed.where(time_in_days("time", None, end)).select("user_id", "time", F.lit("feed").alias("product"))
            .unionByName(messages.where(time_in_days("time", None, end))
                         .select("user_id", "time", F.lit("messenger").alias("product"))))
    first = acts.groupBy("product", "user_id").agg(F.min("time").alias("first_time"))
    return (first.select("product", utc_date("first_time").alias("start_date"))
            .where(F.col("start_date") >= F.lit(start))
            .groupBy("start_date", "product").agg(F.count(F.lit(1)).alias("users"))
            .select("start_date", "product", "users"))


def weekly_audience(feed: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Per Monday week of [as_of - days, as_of]: new, retained and gone (negative) users.

    Each distinct (user, week) is compared with the same user's previous and next active week
    (a window per user, who has at most days/7 + 1 rows); the week after as_of's Monday is
    dropped. Activity before the window is ignored, so the first week is all new.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)
    weeks = (feed.where(time_in_days("time", start, end + dt.timedelta(days=1)))
             .select("user_id", monday(utc_date("time")).alias("week")).distinct())
    by_user = Window.partitionBy("user_id").orderBy("week")
    flags = weeks.select(
        "week",
        (F.lag("week").over(by_user) == F.date_sub("week", 7)).alias("had_prev"),
        (F.lead("week").over(by_user) == F.date_add("week", 7)).alias("has_next"),
    )
    # A user active in w is retained if also active in w-1, else new; if not active in w+1
    # the user is counted (negatively) as gone in week w+1.
    rows = flags.select(
        F.explode(F.array(
            F.struct(F.col("week").alias("week"),
                     F.when(F.col("had_prev"), 0).otherwise(1).alias("new"),
                     F.when(F.col("had_prev"), 1).otherwise(0).alias("retained"),
                     F.lit(0).alias("gone")),
            F.struct(F.date_add("week", 7).alias("week"), F.lit(0).alias("new"), F.lit(0).alias("retained"),
                     F.when(F.col("has_next"), 0).otherwise(-1).alias("gone")),
        )).alias("r")).select("r.*")
    return (rows.where(F.col("week") <= monday(F.lit(end)))
            .groupBy("week")
            .agg(F.sum("new").cast("long").alias("new"), F.sum("retained").cast("long").alias("retained"),
                 F.sum("gone").cast("long").alias("gone"))
            .where((F.col("new") != 0) | (F.col("retained") != 0) | (F.col("gone") != 0)))


def top_posts(feed: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Yesterday's k posts with the most likes (ties: smaller post_id), with views and events."""
    day = as_date(as_of) - dt.timedelta(days=1)
    per_post = (feed.where(time_in_days("time", day, day + dt.timedelta(days=1)))
                .groupBy("post_id")
                .agg(count_action("like").alias("likes"), count_action("view").alias("views"),
                     F.count(F.lit(1)).alias("events")))
    return per_post.orderBy(F.desc("likes"), F.asc("post_id")).limit(k)


def top_cities(feed: DataFrame, as_of, k: int = 5) -> DataFrame:
    """Yesterday's k cities by distinct users; cities compared exactly as stored.

    Ties go to the smaller city in code-point order (Spark compares strings as UTF-8 bytes,
    which orders the same way).
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    per_city = (feed.where(time_in_days("time", day, day + dt.timedelta(days=1)) & F.col("city").isNotNull())
                .groupBy("city").agg(F.count_distinct("user_id").alias("users")))
    return per_city.orderBy(F.desc("users"), F.asc("city")).limit(k)


def traffic_by_source(feed: DataFrame, messages: DataFrame, as_of, days: int = 28,
                      sources=("ads", "organic")) -> DataFrame:
    """Daily distinct users per product and source, for (day, source) pairs in both products."""
    end = as_date(as_of)
    start = end - dt.timedelta(days=days)

    def per_source(df: DataFrame, name: str) -> DataFrame:
        return (df.where(time_in_days("time", start, end) & F.col("source").isin(list(sources)))
                .groupBy(utc_date("time").alias("event_date"), "source")
                .agg(F.count_distinct("user_id").alias(name)))

    both = per_source(feed, "feed_users").join(per_source(messages, "msg_users"), ["event_date", "source"])
    aggs = []
    for s in sources:
        aggs.append(F.sum(F.when(F.col("source") == s, F.col("msg_users")).otherwise(0)).alias(f"msg_{s}"))
    for s in sources:
        aggs.append(F.sum(F.when(F.col("source") == s, F.col("feed_users")).otherwise(0)).alias(f"feed_{s}"))
    return both.groupBy("event_date").agg(*aggs)


def weekly_active_users(feed: DataFrame, messages: DataFrame, exact: bool = False,
                        rsd: float = APPROX_RSD) -> DataFrame:
    """Per Monday week and product: rows and distinct users (senders for the messenger)."""
    acts = (feed.select("user_id", "time", F.lit("feed").alias("product"))
            .unionByName(messages.select("user_id", "time", F.lit("messenger").alias("product"))))
    return (acts.groupBy(monday(utc_date("time")).alias("week"), "product")
            .agg(F.count(F.lit(1)).alias("rows"), _distinct("user_id", exact, rsd).alias("users")))
