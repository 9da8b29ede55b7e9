"""When each user had which OS, gender and age.

A sighting is a row of either log: (user_id, time, os, gender, age). Neighbouring sightings of a user with equal
attributes form one period. The table of periods can be kept current from newly arrived sightings alone; the log is
read again only for users whose late rows contradict a period, and only from that time on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_date, as_instant, floor_time
from ..sources.workspace import checkpointed

ATTRIBUTES = ["os", "gender", "age"]
PERIOD_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("os", T.StringType()), T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("last_seen", T.TimestampType()),
])


def sightings(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of both logs that show a user's attributes; receivers of messages show none."""
    columns = ["user_id", "time", *ATTRIBUTES]
    return feed.select(*columns).unionByName(messages.select(*columns))


def _differs(before: Column, now: Column) -> Column:
    return ~before.eqNullSafe(now)


def profile_periods(seen: DataFrame) -> DataFrame:
    """One row per user and period (``PERIOD_SCHEMA``); last_seen is the user's last sighting of all.

    Of sightings at the same time only the smallest (os, gender, age) counts, nulls first. Sightings are first reduced
    to changes within each user's hour, so that a very active user is no burden for the window over whole users.
    """
    shown = (seen.groupBy("user_id", "time").agg(F.min(F.struct(*ATTRIBUTES)).alias("shown"))
             .withColumn("_hour", floor_time("time", 60)))
    hour = Window.partitionBy("user_id", "_hour").orderBy("time")
    user = Window.partitionBy("user_id").orderBy("time")
    changes = (shown.withColumns({"_new": _differs(F.lag("shown").over(hour), F.col("shown")), "_last": F.lead("time").over(hour).isNull()})
               .where("_new or _last"))
    starts = (changes.withColumns({"_new": _differs(F.lag("shown").over(user), F.col("shown")),
                                   "last_seen": F.max("time").over(Window.partitionBy("user_id"))})
              .where("_new"))
    return starts.select("user_id", "shown.*", F.col("time").alias("valid_from"), F.lead("time").over(user).alias("valid_to"), "last_seen")


def contradicted(periods: DataFrame, arrived: DataFrame) -> DataFrame:
    """Users with arrived sightings inside a period of other attributes, and since when (user_id, since).

    Arrived rows are compared as spans per user, hour and attributes, which may name a user needlessly but misses none.
    """
    spans = (arrived.groupBy("user_id", floor_time("time", 60).alias("_hour"), F.struct(*ATTRIBUTES).alias("_shown"))
             .agg(F.min("time").alias("_first"), F.max("time").alias("_last")))
    begins_before_end = F.when(F.col("valid_to").isNull(), F.col("_first") <= F.col("last_seen")).otherwise(F.col("_first") < F.col("valid_to"))
    return (spans.join(periods, "user_id")
            .where(begins_before_end & (F.col("_last") >= F.col("valid_from")) & _differs(F.struct(*ATTRIBUTES), F.col("_shown")))
            .groupBy("user_id").agg(F.min("_first").alias("since")))


def updated_periods(periods: DataFrame, arrived: DataFrame, logged: Callable[[], DataFrame]) -> DataFrame:
    """The periods after more sightings have arrived, in any order.

    ``logged`` gives all sightings of the logs. It is called only if late rows contradict a period: where the old
    attributes come back after such a row is known from the log alone. Rows that arrived twice change nothing.
    """
    known = (periods.select("user_id", F.col("valid_from").alias("time"), *ATTRIBUTES)
             .unionByName(periods.where("valid_to is null").select("user_id", F.col("last_seen").alias("time"), *ATTRIBUTES)))
    seen = known.unionByName(arrived)
    late = checkpointed(contradicted(periods, arrived))
    earliest = late.agg(F.min(F.unix_micros("since"))).first()[0]
    if earliest is not None:
        again = logged().where(F.col("time") >= F.timestamp_micros(F.lit(earliest))).join(late, "user_id").where("time >= since")
        seen = seen.unionByName(again.drop("since"))
    return profile_periods(seen)


def profiles_at_end(periods: DataFrame, day) -> DataFrame:
    """Each user's attributes at the end of a day (user_id, os, gender, age); users not yet seen have no row."""
    end = F.lit(as_instant(as_date(day) + dt.timedelta(days=1)))
    return (periods.where((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= end)))
            .select("user_id", *ATTRIBUTES))
