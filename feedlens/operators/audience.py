"""Audience of any span of days and any mix of user attributes, counted from stored daily summaries.

A summary is a HyperLogLog sketch of the users of one day and mix. Sketches of several days or mixes merge into that of
all their users together, so the log rows of a day are read once and never again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import age_band, gender_label, time_in_days, utc_date

MIX = ["os", "source", "gender_label", "age_band"]
SUMMARY_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()), *(T.StructField(c, T.StringType()) for c in MIX),
                               T.StructField("users", T.BinaryType())])
#: 2^14 registers: a standard error of 0.8 %, and at most 16 KB for each day and mix
PRECISION = 14


def daily_summaries(feed: DataFrame, messages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day in [start, end] and mix (``SUMMARY_SCHEMA``): the users with a feed row or a sent message.

    Each row counts under its own attributes, a missing OS or source as 'unknown'. NULL in a column of the mix stands for
    all values together. Log rows are summed up per single mix first; only those few sketches are merged into wider ones.
    """
    columns = ["user_id", "time", "os", "source", "gender", "age"]
    in_days = time_in_days("time", start, end + dt.timedelta(days=1))
    rows = feed.where(in_days).select(*columns).unionByName(messages.where(in_days).select(*columns))
    single = (rows.groupBy(utc_date("time").alias("event_date"), F.coalesce("os", F.lit("unknown")).alias("os"),
                           F.coalesce("source", F.lit("unknown")).alias("source"),
                           gender_label("gender").alias("gender_label"), age_band("age").alias("age_band"))
              .agg(F.hll_sketch_agg("user_id", PRECISION).alias("users")))
    sets = [["event_date", *(c for i, c in enumerate(MIX) if chosen >> i & 1)] for chosen in range(2 ** len(MIX))]
    return (single.groupingSets([[F.col(c) for c in columns] for columns in sets], "event_date", *MIX)
            .agg(F.hll_union_agg("users").alias("users")).select(*SUMMARY_SCHEMA.fieldNames()))


def audience_cube(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per date in [start, end] and mix: about how many users were active on it and in the 7 and 28 days ending with it."""
    spread = (summaries.where(F.col("event_date").between(F.lit(start - dt.timedelta(days=27)), F.lit(end)))
              .withColumn("_ago", F.explode(F.sequence(F.lit(0), F.lit(27))))
              .withColumn("event_date", F.date_add("event_date", F.col("_ago")))
              .where(F.col("event_date").between(F.lit(start), F.lit(end))))

    def users(days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("_ago") < days, F.col("users")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("long")

    return spread.groupBy("event_date", *MIX).agg(users(1).alias("dau"), users(7).alias("wau"), users(28).alias("mau"))
