"""Daily per-user activity and its slices by OS, gender and age band.

The logs are first compacted to per-day partial aggregates that can be combined again by
summing counts and taking the latest time:

* feed tuples:   (event_date, user_id, os, gender, age) -> views, likes, last_us
* message pairs: (event_date, user_id, receiver_id)     -> messages
* sender tuples: (event_date, user_id, os, gender, age) -> last_us

Batch jobs compact whole logs; the streaming jobs compact each micro-batch and store the parts.
Everything downstream (activity, profiles, slices) is computed from parts, so both paths give
the same tables. Message measures are computed without a join: both directions of each
(sender, receiver) pair are stacked and summed per user, so ``users_sent`` (distinct receivers)
is the number of pairs a user sends on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_band, as_date, as_instant, count_action, gender_label, time_in_days, utc_date
from ..sources.schemas import MEASURES
from .profiles import profiles_at_end

TUPLE = ["os", "gender", "age"]
MESSAGE_MEASURES = ["messages_sent", "messages_received", "users_sent", "users_received"]
ACTIVITY_COLUMNS = ["event_date", "user_id", "os", "gender", "age", "views", "likes",
                    "messages_sent", "messages_received", "users_sent", "users_received"]


def compact_feed(feed: DataFrame) -> DataFrame:
    return (feed.groupBy(utc_date("time").alias("event_date"), "user_id", *TUPLE)
            .agg(count_action("view").alias("views"), count_action("like").alias("likes"),
                 F.max(F.unix_micros("time")).alias("last_us")))


def compact_pairs(messages: DataFrame) -> DataFrame:
    return (messages.groupBy(utc_date("time").alias("event_date"), "user_id", "receiver_id")
            .agg(F.count(F.lit(1)).alias("messages")))


def compact_senders(messages: DataFrame) -> DataFrame:
    return (messages.groupBy(utc_date("time").alias("event_date"), "user_id", *TUPLE)
            .agg(F.max(F.unix_micros("time")).alias("last_us")))


def compact_messages(messages: DataFrame) -> DataFrame:
    """Message pairs and sender tuples in one table, so that the log is read once for both."""
    return (messages.groupBy(utc_date("time").alias("event_date"), "user_id", "receiver_id", *TUPLE)
            .agg(F.count(F.lit(1)).alias("messages"), F.max(F.unix_micros("time")).alias("last_us")))


def _in_days(df: DataFrame, start, end) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.lit(as_date(end)))
    return df.where(cond)


def _measures_from_parts(feed_tuples: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """(event_date, user_id) -> the six measures, summed over the user's tuples and pairs."""
    z = F.lit(0).cast("long")
    pair = pairs.groupBy("event_date", "user_id", "receiver_id").agg(F.sum("messages").alias("n"))
    stacked = (
        pair.select("event_date", "user_id", z.alias("views"), z.alias("likes"),
                                 F.col("n").alias("messages_sent"), z.alias("messages_received"),
                                 F.lit(1).cast("long").alias("users_sent"), z.alias("users_received"))
        .unionByName(pair.select("event_date", F.col("receiver_id").alias("user_id"), z.alias("views"),
                                 z.alias("likes"), z.alias("messages_sent"),
                                 F.col("n").alias("messages_received"), z.alias("users_sent"),
                                 F.lit(1).cast("long").alias("users_received")))
    )
    if feed_tuples is not None:
        stacked = stacked.unionByName(
            feed_tuples.select("event_date", "user_id", F.col("views").cast("long").alias("views"),
                               F.col("likes").cast("long").alias("likes"),
                               z.alias("messages_sent"), z.alias("messages_received"),
                               z.alias("users_sent"), z.alias("users_received")))
    return stacked.groupBy("event_date", "user_id").agg(*[F.sum(m).alias(m) for m in MEASURES])


def _latest(tuples: DataFrame, keys: list[str]) -> DataFrame:
    """Latest (os, gender, age) per key; equal times go to the smallest tuple, nulls first."""
    return (tuples.groupBy(*keys)
            .agg(F.min(F.struct((-F.col("last_us")).alias("neg_us"), *TUPLE)).alias("p"))
            .select(*keys, F.col("p.os").alias("os"), F.col("p.gender").alias("gender"),
                    F.col("p.age").alias("age")))


def profile_parts(feed_tuples: DataFrame, sender_tuples: DataFrame) -> DataFrame:
    """Per-day latest-tuple parts of both logs: (event_date, user_id, os, gender, age, last_us)."""
    return (feed_tuples.select("event_date", "user_id", *TUPLE, "last_us")
            .unionByName(sender_tuples.select("event_date", "user_id", *TUPLE, "last_us")))


def fold_profiles(parts: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Latest profile per user (user_id, last_us, os, gender, age) over profile parts, merged with an
    earlier profile table if given."""
    rows = parts.select(*PROFILE_COLUMNS)
    if before is not None:
        rows = rows.unionByName(before.select(*PROFILE_COLUMNS))
    return _pick_latest(rows)


def activity_from_parts(feed_tuples: DataFrame, pairs: DataFrame, sender_tuples: DataFrame,
                        start=None, end=None, seed: DataFrame | None = None) -> DataFrame:
    """Per (event_date, user_id) in [start, end]: latest profile as of the end of that day and
    the six measures (0 where absent).

    The profile of a day is the tuple of the user's latest row up to that day's end. The day's
    own latest tuple is carried forward per user with a window (a user has one row per active
    day); rows before ``start`` are folded into one seed row per user. ``seed`` may supply those
    rows instead (user_id, last_us, os, gender, age: the latest profile before ``start``), so the
    parts before ``start`` need not be read.
    """
    measures = _measures_from_parts(_in_days(feed_tuples, start, end), _in_days(pairs, start, end))
    prof = profile_parts(_in_days(feed_tuples, None, end), _in_days(sender_tuples, None, end))
    daily = _latest(_in_days(prof, start, None), ["event_date", "user_id"]).withColumn("found", F.lit(True))
    rows = measures.join(daily, ["event_date", "user_id"], "left").withColumn("seed", F.lit(False))
    if start is not None:
        if seed is None:
            seed = _latest(prof.where(F.col("event_date") < F.lit(as_date(start))), ["user_id"])
        seed = seed.select(F.lit(as_date(start) - dt.timedelta(days=1)).alias("event_date"), "user_id", *TUPLE)
        rows = rows.unionByName(seed.withColumns({"seed": F.lit(True), "found": F.lit(True)}),
                                allowMissingColumns=True)
    rows = rows.withColumn("prof", F.when(F.col("found"), F.struct(*TUPLE)))
    w = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.withColumn("cur", F.last("prof", ignorenulls=True).over(w)).where(~F.col("seed"))
    return carried.select(
        "event_date", "user_id", F.col("cur.os").alias("os"), F.col("cur.gender").alias("gender"),
        F.col("cur.age").alias("age"), "views", "likes", *MESSAGE_MEASURES)


def user_feed_activity(feed: DataFrame, day) -> DataFrame:
    """One day's views and likes per user and attribute tuple (a null os is its own value)."""
    d = as_date(day)
    rows = feed.where(time_in_days("time", d, d + dt.timedelta(days=1)))
    return (rows.groupBy("user_id", *TUPLE)
            .agg(count_action("view").alias("views"), count_action("like").alias("likes"))
            .select(F.lit(d).alias("event_date"), "user_id", *TUPLE, "views", "likes"))


def user_message_activity(messages: DataFrame, day) -> DataFrame:
    """One day's messages sent and received and distinct counterparts per user.

    Receive-only users are included; a self-message counts in both directions.
    """
    d = as_date(day)
    pairs = compact_pairs(messages.where(time_in_days("time", d, d + dt.timedelta(days=1))))
    m = _measures_from_parts(None, pairs)
    return m.select("event_date", "user_id", "messages_sent", "users_sent", "messages_received", "users_received")


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct (user_id, age, gender, os) an actor or sender has shown, with last_seen."""
    rows = (feed.select("user_id", "age", "gender", "os", "time")
            .unionByName(messages.select("user_id", "age", "gender", "os", "time")))
    return rows.groupBy("user_id", "age", "gender", "os").agg(F.max("time").alias("last_seen"))


PROFILE_COLUMNS = ["user_id", "last_us", *TUPLE]


def _pick_latest(profiles: DataFrame) -> DataFrame:
    return (profiles.groupBy("user_id")
            .agg(F.min(F.struct((-F.col("last_us")).alias("neg_us"), *TUPLE)).alias("p"))
            .select("user_id", (-F.col("p.neg_us")).alias("last_us"), *[F.col(f"p.{c}").alias(c) for c in TUPLE]))


def user_daily_activity(feed: DataFrame, messages: DataFrame, day, periods: DataFrame | None = None) -> DataFrame:
    """Per user active on ``day`` (feed row, sent or received message): latest profile as of the
    end of the day and the six measures, 0 where the user had none.

    With a table of profile ``periods`` that covers the logs, only the day's own rows are read. Without it the logs
    are read up to the day's end: one aggregate per user and tuple yields its latest time and the day's feed counts together.
    """
    d = as_date(day)
    if periods is not None:
        on_that_day = time_in_days("time", d, d + dt.timedelta(days=1))
        measures = _measures_from_parts(compact_feed(feed.where(on_that_day)), compact_pairs(messages.where(on_that_day)))
        return measures.join(profiles_at_end(periods, d), "user_id", "left").select(*ACTIVITY_COLUMNS)
    start, end = as_instant(d), as_instant(d + dt.timedelta(days=1))
    on_day = F.col("time") >= F.lit(start)
    z = F.lit(0).cast("long")
    acts = (feed.where(F.col("time") < F.lit(end))
            .select("user_id", *TUPLE, "time", (on_day & (F.col("action") == "view")).cast("long").alias("v"),
                    (on_day & (F.col("action") == "like")).cast("long").alias("l"), on_day.alias("active"))
            .unionByName(messages.where(F.col("time") < F.lit(end))
                         .select("user_id", *TUPLE, "time", z.alias("v"), z.alias("l"), on_day.alias("active"))))
    # numbers per tuple first: they are summed up without sorting the log rows, and a user has few tuples
    shown = acts.groupBy("user_id", *TUPLE).agg(
        F.max(F.unix_micros("time")).alias("last_us"), F.sum("v").alias("views"), F.sum("l").alias("likes"),
        F.max("active").alias("active"))
    day_pairs = compact_pairs(messages.where(time_in_days("time", d, d + dt.timedelta(days=1))))
    msg = _measures_from_parts(None, day_pairs)
    rows = (shown.select("user_id", F.struct((-F.col("last_us")).alias("neg_us"), *TUPLE).alias("prof"), "views", "likes", "active",
                         *[z.alias(c) for c in MESSAGE_MEASURES])
            .unionByName(msg.select("user_id", F.lit(None).alias("prof"), z.alias("views"), z.alias("likes"),
                                    F.lit(True).alias("active"), *MESSAGE_MEASURES)))
    per_user = rows.groupBy("user_id").agg(
        F.min("prof").alias("prof"), F.max("active").alias("active"),
        *[F.sum(c).alias(c) for c in ["views", "likes", *MESSAGE_MEASURES]])
    return per_user.where(F.col("active")).select(
        F.lit(d).alias("event_date"), "user_id", F.col("prof.os").alias("os"),
        F.col("prof.gender").alias("gender"), F.col("prof.age").alias("age"),
        *[F.col(c).cast("long").alias(c) for c in ["views", "likes", *MESSAGE_MEASURES]])


def activity_history(feed: DataFrame, messages: DataFrame, start=None, end=None,
                     keep: Callable[[DataFrame], DataFrame] = lambda parts: parts) -> DataFrame:
    """``user_daily_activity`` for every day in [start, end] (default: all days), in one pass.

    The compacted logs are used several times. ``keep`` can store them first (see ``checkpointed``), so that each log
    is read only once.
    """
    e = None if end is None else as_date(end) + dt.timedelta(days=1)
    actions = keep(compact_feed(feed.where(time_in_days("time", None, e))))
    sent = keep(compact_messages(messages.where(time_in_days("time", None, e))))
    return activity_from_parts(actions, sent, sent, start, end)


def label_demographics(activity: DataFrame, age_bands=None) -> DataFrame:
    """Adds ``gender_label`` and the right-closed ``age_band`` to per-user activity rows."""
    band = age_band("age") if age_bands is None else age_band("age", age_bands)
    return activity.withColumns({"gender_label": gender_label("gender"), "age_band": band})


def slice_dimensions() -> dict:
    """The value of each slicing dimension on a labelled activity row."""
    return {
        "os": F.coalesce(F.col("os"), F.lit("unknown")),
        "gender": F.col("gender_label"),
        "age": F.col("age_band"),
    }


def activity_slices(labeled: DataFrame, dims=("os", "gender", "age")) -> DataFrame:
    """Sums the six measures by each dimension in ``dims`` (OS, gender label, age band), in long
    format: metric names the dimension and submetric its value (a missing OS is 'unknown').

    One pass: each user row is stacked into its slices and aggregated once, with partial
    aggregation before the shuffle. Empty bands give no row.
    """
    values = slice_dimensions()
    pairs = []
    for d in dims:
        pairs += [F.lit(d), values[d]]
    stacked = labeled.select(
        "event_date", *MEASURES, F.stack(F.lit(len(dims)), *pairs).alias("metric", "submetric"))
    return (stacked.groupBy("event_date", "metric", "submetric")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
            .select("event_date", "metric", "submetric", *MEASURES))


def daily_slices(feed: DataFrame, messages: DataFrame, day, periods: DataFrame | None = None) -> DataFrame:
    """The slice rows of one day, from the logs and, if given, the table of profile periods."""
    return activity_slices(label_demographics(user_daily_activity(feed, messages, day, periods)))


def slices_history(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """The slice rows of every day in [start, end], from one activity pass."""
    return activity_slices(label_demographics(activity_history(feed, messages, start, end)))
