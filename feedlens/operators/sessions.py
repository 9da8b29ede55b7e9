"""Visits to the app: runs of a user's actions with pauses of at most half an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..sources.workspace import checkpointed
from .experiments import exclusive_cumsum

PAUSE = 30 * 60_000_000  # microseconds


def sessions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per session: user_id, event_date (UTC day of its first action), actions, mixed, length (microseconds).

    Feed rows and sent messages count. Actions of one half hour of the clock are never more than the allowed
    pause apart, so they are merged first: a user has at most 48 rows a day to put in order, however active.
    """
    us = F.unix_micros("time").alias("us")
    acts = (feed.select("user_id", us, F.lit(True).alias("feed"))
            .unionByName(messages.select("user_id", us, F.lit(False).alias("feed"))))
    halves = (acts.groupBy("user_id", F.floor(F.col("us") / PAUSE).alias("half"))
              .agg(F.min("us").alias("first"), F.max("us").alias("last"), F.count(F.lit(1)).alias("actions"),
                   F.max("feed").alias("feed"), F.max(~F.col("feed")).alias("message")))
    order = Window.partitionBy("user_id").orderBy("half")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > PAUSE, F.lit(True))
    return (halves.withColumn("starts", starts.cast("int"))
            .withColumn("session", F.sum("starts").over(order))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("actions").alias("actions"),
                 (F.max("feed") & F.max("message")).alias("mixed"))
            .select("user_id", utc_date(F.timestamp_micros("first")).alias("event_date"), "actions", "mixed",
                    (F.col("last") - F.col("first")).alias("length")))


def daily_sessions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day on which sessions start: sessions, users, actions, mixed (feed and messages), mean and 90th percentile minutes.

    The percentile is exact (linear between neighbours) and comes from counts per length, so no task holds a
    whole day's lengths.
    """
    found = checkpointed(sessions(feed, messages))
    days = found.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"), F.sum("actions").alias("actions"),
        F.count_if("mixed").alias("mixed"), (F.avg("length") / 60e6).alias("mean_minutes"))
    lengths = found.groupBy("event_date", "length").agg(F.count(F.lit(1)).alias("n"))
    place = 9 * (F.col("sessions") - 1)  # in tenths of a position

    def at(position):
        return F.max(F.when((F.col("below_n") <= position) & (position < F.col("below_n") + F.col("n")), F.col("length")))

    low = F.floor(place / 10)
    p90 = (exclusive_cumsum(lengths, "length", ["n"], ["event_date"])
           .join(days.select("event_date", "sessions"), "event_date").groupBy("event_date", "sessions")
           .agg(at(low).alias("low"), at(F.least(low + 1, F.col("sessions") - 1)).alias("high"))
           .select("event_date", ((F.col("low") + (F.col("high") - F.col("low")) * (place % 10) / 10) / 60e6).alias("p90_minutes")))
    return days.join(p90, "event_date").select(*days.columns, "p90_minutes")
