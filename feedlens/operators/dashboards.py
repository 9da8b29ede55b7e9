"""Datasets behind the product dashboards: intraday feed, overview by period, product overlap,
retention by traffic source, a campaign cohort and segment outages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, count_action, floor_time, monday, ratio, time_in_days, utc_date


def feed_intraday(feed: DataFrame, day) -> DataFrame:
    """Per 15-minute bucket of ``day``: distinct users, views, likes and ctr."""
    d = as_date(day)
    return (feed.where(time_in_days("time", d, d + dt.timedelta(days=1)))
            .groupBy(floor_time("time", 15).alias("bucket"))
            .agg(F.count_distinct("user_id").alias("users"), count_action("view").alias("views"),
                 count_action("like").alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


def period_of(day_col, grain: str):
    if grain == "day":
        return day_col
    if grain == "week":
        return monday(day_col)
    if grain == "month":
        return F.trunc(day_col, "month")
    raise ValueError(f"grain must be day, week or month, not {grain!r}")


def feed_overview(feed: DataFrame, grain: str = "week") -> DataFrame:
    """Per day, Monday week or month: likes, views, ctr and exact distinct users."""
    return (feed.groupBy(period_of(utc_date("time"), grain).alias("period"))
            .agg(count_action("like").alias("likes"), count_action("view").alias("views"),
                 F.count_distinct("user_id").alias("users"))
            .select("period", "likes", "views", ratio("likes", "views").alias("ctr"), "users"))


def product_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: users active in the feed only, the messenger only (as senders), and both."""
    acts = (feed.select(utc_date("time").alias("event_date"), "user_id", F.lit(1).alias("f"), F.lit(0).alias("m"))
            .unionByName(messages.select(utc_date("time").alias("event_date"), "user_id",
                                         F.lit(0).alias("f"), F.lit(1).alias("m"))))
    per_user = acts.groupBy("event_date", "user_id").agg(F.max("f").alias("f"), F.max("m").alias("m"))
    return per_user.groupBy("event_date").agg(
        F.count_if((F.col("f") == 1) & (F.col("m") == 0)).alias("feed_only"),
        F.count_if((F.col("f") == 0) & (F.col("m") == 1)).alias("messenger_only"),
        F.count_if((F.col("f") == 1) & (F.col("m") == 1)).alias("both"))


def cohort_days(feed: DataFrame, end_exclusive=None) -> DataFrame:
    """One row per user and feed day: user_id, day, and the user's cohort_date (first feed day) and source.

    The source is that of the user's earliest row (equal times: the smaller source). The log is read once.
    """
    days = (feed.where(time_in_days("time", None, end_exclusive)).groupBy("user_id", utc_date("time").alias("day"))
            .agg(F.min(F.struct("time", "source")).alias("_first")))
    return (days.withColumn("_first", F.min("_first").over(Window.partitionBy("user_id")))
            .select("user_id", "day", utc_date("_first.time").alias("cohort_date"), F.col("_first.source").alias("source")))


def active_after(active: DataFrame, keys: list[str], offsets: Column) -> DataFrame:
    """Per cohort (``keys``) and offset: cohort_users, and how many of them were active at that offset.

    ``active`` has one row per user and offset since the user's begin, so offset 0 counts the whole cohort.
    """
    counts = active.groupBy(*keys, "offset").agg(F.count(F.lit(1)).alias("n"))  # one row per cohort and day or week
    found = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("offset", "n"))).alias("_n"))
    return (found.select("*", F.explode(offsets).alias("offset"))
            .select(*keys, "offset", F.try_element_at("_n", F.lit(0)).alias("cohort_users"),
                    F.coalesce(F.try_element_at("_n", F.col("offset")), F.lit(0)).cast("long").alias("active")))


def retention_by_source(feed: DataFrame, as_of, offsets=(1, 7, 28)) -> DataFrame:
    """Share of each (first day, source) cohort active again exactly N days later, for every
    offset N whose day is on or before as_of - 1."""
    last = as_date(as_of) - dt.timedelta(days=1)
    active = cohort_days(feed, as_of).withColumn("offset", F.datediff("day", "cohort_date"))
    found = active_after(active.where(F.col("offset").isin([0, *map(int, offsets)])), ["cohort_date", "source"],
                         F.array(*[F.lit(int(o)) for o in offsets]))
    return (found.where(F.date_add("cohort_date", F.col("offset")) <= F.lit(last))
            .withColumnRenamed("active", "retained").withColumn("share", ratio("retained", "cohort_users")))


def campaign_cohort(feed: DataFrame, day, source: str = "ads", as_of=None) -> DataFrame:
    """Size and day-by-day activity of one day's cohort from ``source`` beside that day's other
    new users, for offsets 0 .. (as_of - 1) - day."""
    d = as_date(day)
    days = (as_date(as_of) - d).days
    campaign = F.coalesce(F.col("source") == source, F.lit(False))
    act = (cohort_days(feed, as_of).where(F.col("cohort_date") == F.lit(d)).groupBy(F.datediff("day", F.lit(d)).alias("offset"))
           .agg(F.count_if(campaign).alias("campaign"), F.count_if(~campaign).alias("other")))
    grid = feed.sparkSession.range(0, max(days, 0)).select(F.col("id").cast("int").alias("offset"))
    everyone = Window.partitionBy()  # one row per day since the campaign
    filled = grid.join(act, "offset", "left").fillna(0, ["campaign", "other"])
    size = {c: F.max(F.when(F.col("offset") == 0, F.col(c))).over(everyone) for c in ("campaign", "other")}
    return filled.select("offset", size["campaign"].alias("campaign_users"), F.col("campaign").alias("campaign_active"),
                         size["other"].alias("other_users"), F.col("other").alias("other_active"))


def outage_segments(feed: DataFrame, day, dims=("os", "source", "city"), days: int = 7) -> DataFrame:
    """Per (dimension, value): distinct users on ``day`` and the mean daily distinct users over
    the ``days`` days before (days without users count as 0), and their ratio."""
    d = as_date(day)
    rows = feed.where(time_in_days("time", d - dt.timedelta(days=days), d + dt.timedelta(days=1)))
    seg = rows.select(
        utc_date("time").alias("day"), "user_id",
        F.explode(F.array(*[F.struct(F.lit(x).alias("dimension"),
                                     F.coalesce(F.col(x).cast("string"), F.lit("unknown")).alias("value"))
                            for x in dims])).alias("s"))
    daily = (seg.groupBy(F.col("s.dimension").alias("dimension"), F.col("s.value").alias("value"), "day")
             .agg(F.count_distinct("user_id").alias("users")))
    return (daily.groupBy("dimension", "value")
            .agg(F.sum(F.when(F.col("day") == F.lit(d), F.col("users")).otherwise(0)).cast("long").alias("users"),
                 (F.sum(F.when(F.col("day") < F.lit(d), F.col("users")).otherwise(0)) / float(days)).alias("baseline"))
            .withColumn("ratio", F.try_divide(F.col("users").cast("double"), F.col("baseline"))))


def weekly_retention(feed: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Share of each first-week cohort (Monday of the user's first feed day) active in the feed
    N weeks later, for N = 0..weeks and weeks that start on or before the Monday of as_of - 1."""
    last_week = monday(F.lit(as_date(as_of) - dt.timedelta(days=1)))
    cohort_week = monday("cohort_date")
    active = (cohort_days(feed, as_of)
              .select("user_id", cohort_week.alias("cohort_week"), (F.datediff(monday("day"), cohort_week) / 7).cast("int").alias("offset"))
              .where(F.col("offset") <= weeks).distinct())
    return (active_after(active, ["cohort_week"], F.sequence(F.lit(0), F.lit(weeks)))
            .where(F.date_add("cohort_week", F.col("offset") * 7) <= last_week)
            .select("cohort_week", F.col("offset").alias("week_offset"), "cohort_users", "active")
            .withColumn("share", ratio("active", "cohort_users")))


def rolling_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Exact daily, trailing 7-day and 28-day users of the feed, the messenger (senders) and either of them.

    Each active day of a user counts from that day until the window ends or the user's next active day takes
    over. So a user adds one and takes off one per active day, and only the sums per day are accumulated. A user's day
    is one row for all products.
    """
    rows = [log.select("user_id", utc_date("time").alias("event_date"), F.lit(log is feed).alias("feed"),
                       F.lit(log is messages).alias("messenger")) for log in (feed, messages)]
    days = (rows[0].union(rows[1]).where("user_id is not null and event_date is not null")
            .groupBy("user_id", "event_date").agg(F.max("feed").alias("feed"), F.max("messenger").alias("messenger"))
            .withColumn("any", F.lit(True)))
    day = F.col("event_date")
    later = Window.partitionBy("user_id").orderBy(day.desc()).rowsBetween(Window.unboundedPreceding, -1)
    products = ["feed", "messenger", "any"]
    days = days.withColumns({f"_next_{p}": F.last(F.when(F.col(p), day), ignorenulls=True).over(later) for p in products})

    def change(product: str, on: Column, dau: int, wau: int, mau: int) -> Column:
        return F.struct(F.when(F.col(product), product).alias("product"), on.alias("event_date"),
                        F.lit(dau).alias("dau"), F.lit(wau).alias("wau"), F.lit(mau).alias("mau"))

    changes = days.select(F.inline(F.array(*(c for p in products for c in (
        change(p, day, 1, 1, 1), change(p, F.least(F.date_add(day, 7), f"_next_{p}"), 0, -1, 0),
        change(p, F.least(F.date_add(day, 28), f"_next_{p}"), 0, 0, -1)))))).where("product is not null")
    so_far = Window.partitionBy("product").orderBy("event_date")  # one row per day
    return (changes.groupBy("event_date", "product").agg(*[F.sum(c).alias(c) for c in ("dau", "wau", "mau")])
            .withColumns({c: F.sum(c).over(so_far) for c in ("wau", "mau")})
            .where("dau > 0").withColumn("stickiness", ratio("dau", "mau")))
