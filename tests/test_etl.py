"""Per-user activity, profiles, labels and slices on hand-built edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import etl as E

from .helpers import empty_feed, feed_rows, message_rows

DAY = dt.date(2025, 4, 6)


def by_user(df):
    return {r.user_id: r for r in df.collect()}


def test_message_directions_and_user_zero(spark):
    msgs = message_rows(spark, [(0, 1, "2025-04-06 10:00:00", 0, 30, "c", "iOS", "ads"),
                                (0, 1, "2025-04-06 11:00:00", 0, 30, "c", "iOS", "ads"),
                                (0, 1, "2025-04-06 11:00:00", 0, 30, "c", "iOS", "ads"),
                                (2, 2, "2025-04-06 12:00:00", 1, 20, "c", "iOS", "ads")])
    u = by_user(E.user_message_activity(msgs, DAY))
    assert (u[0].messages_sent, u[0].users_sent, u[0].messages_received) == (3, 1, 0)
    assert (u[1].messages_received, u[1].users_received, u[1].messages_sent) == (3, 1, 0)
    assert (u[2].messages_sent, u[2].messages_received, u[2].users_sent, u[2].users_received) == (1, 1, 1, 1)


def test_latest_profile_counts_messages_once(spark):
    feed = feed_rows(spark, [(5, 1, "view", "2025-04-06 08:00:00", 0, 30, "c", "Android", "ads", 1),
                             (5, 1, "view", "2025-04-06 09:00:00", 0, 31, "c", "iOS", "ads", 1)])
    msgs = message_rows(spark, [(5, 6, "2025-04-06 10:00:00", 0, 31, "c", "iOS", "ads")])
    u = by_user(E.user_daily_activity(feed, msgs, DAY))
    assert (u[5].os, u[5].age, u[5].views, u[5].messages_sent) == ("iOS", 31, 2, 1)
    assert (u[6].os, u[6].gender, u[6].age, u[6].messages_received) == (None, None, None, 1)
    slices = E.activity_slices(E.label_demographics(E.user_daily_activity(feed, msgs, DAY))).collect()
    unknown = {(r.metric, r.submetric) for r in slices if r.messages_received == 1}
    assert unknown == {("os", "unknown"), ("gender", "unknown"), ("age", "unknown")}
    totals = {}
    for r in slices:
        totals.setdefault(r.metric, [0, 0, 0])
        totals[r.metric] = [a + b for a, b in zip(totals[r.metric], (r.views, r.messages_sent, r.messages_received))]
    assert len({tuple(v) for v in totals.values()}) == 1


def test_profile_ties_take_smallest_tuple_nulls_first(spark):
    feed = feed_rows(spark, [(7, 1, "view", "2025-04-06 08:00:00", 1, 40, "c", "iOS", "ads", 1),
                             (7, 1, "view", "2025-04-06 08:00:00", 1, 40, "c", None, "ads", 1)])
    u = by_user(E.user_daily_activity(feed, message_rows(spark, []), DAY))
    assert u[7].os is None


def test_receiver_profile_from_earlier_days(spark):
    feed = feed_rows(spark, [(8, 1, "view", "2025-04-01 08:00:00", 1, 22, "c", "iOS", "ads", 1)])
    msgs = message_rows(spark, [(9, 8, "2025-04-06 10:00:00", 0, 31, "c", "iOS", "ads")])
    u = by_user(E.user_daily_activity(feed, msgs, DAY))
    assert (u[8].os, u[8].age, u[8].views) == ("iOS", 22, 0)
    hist = {(r.event_date, r.user_id): r for r in E.activity_history(feed, msgs).collect()}
    assert hist[(DAY, 8)].os == "iOS" and hist[(dt.date(2025, 4, 1), 8)].views == 1


def test_age_bands_are_right_closed(spark):
    ages = [0, 18, 19, 50, 51, 201, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int").withColumn("gender", F.lit(None).cast("int"))
    got = [r.age_band for r in E.label_demographics(df).collect()]
    assert got == ["unknown", "0-18", "18-25", "35-50", "50+", "unknown", "unknown"]


def test_feed_activity_keeps_null_os_as_its_own_tuple(spark):
    feed = feed_rows(spark, [(1, 1, "view", "2025-04-06 08:00:00", 1, 22, "c", None, "ads", 1),
                             (1, 1, "like", "2025-04-06 08:00:00", 1, 22, "c", None, "ads", 1),
                             (1, 1, "view", "2025-04-06 09:00:00", 1, 22, "c", "iOS", "ads", 1)])
    rows = sorted((r.os or "", r.views, r.likes) for r in E.user_feed_activity(feed, DAY).collect())
    assert rows == [("", 1, 1), ("iOS", 1, 0)]


def test_history_equals_single_days(spark, sf0001):
    from feedlens.sources.logs import read_feed, read_messages
    feed = read_feed(spark, f"{sf0001}/feed_actions.parquet")
    msgs = read_messages(spark, f"{sf0001}/message_actions.parquet")
    hist = E.activity_history(feed, msgs)
    for day in (dt.date(2025, 3, 3), dt.date(2025, 3, 20), dt.date(2025, 4, 6)):
        single = E.user_daily_activity(feed, msgs, day)
        a = hist.where(F.col("event_date") == F.lit(day))
        assert a.exceptAll(single).count() == 0 and single.exceptAll(a).count() == 0


def test_empty_day_has_no_slices(spark):
    assert E.daily_slices(empty_feed(spark), message_rows(spark, []), DAY).count() == 0


def test_slices_by_chosen_dimensions(spark, sf0001):
    from feedlens.sources.logs import read_feed, read_messages
    labeled = E.label_demographics(E.user_daily_activity(
        read_feed(spark, f"{sf0001}/feed_actions.parquet"), read_messages(spark, f"{sf0001}/message_actions.parquet"), DAY))
    all_dims = E.activity_slices(labeled)
    only_age = E.activity_slices(labeled, dims=("age",))
    assert {r.metric for r in only_age.collect()} == {"age"}
    assert only_age.exceptAll(all_dims.where(F.col("metric") == "age")).count() == 0
