"""The audience cube stays within its bound of exact counts and grows day by day without the earlier log rows."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions.columns import time_in_days
from feedlens.plans import jobs
from feedlens.sources import logs

from .compare import duck
from .helpers import empty_feed, empty_messages

FIRST, LAST = dt.date(2025, 3, 3), dt.date(2025, 4, 6)

EXACT = """
WITH acts AS (
  SELECT DISTINCT CAST(time AS DATE) AS day, user_id, coalesce(os, 'unknown') AS os, coalesce(source, 'unknown') AS source,
         CASE WHEN gender IS NULL THEN 'unknown' WHEN gender = 0 THEN 'Male' ELSE 'Female' END AS gender_label,
         CASE WHEN age IS NULL OR age <= 0 OR age > 200 THEN 'unknown' WHEN age <= 18 THEN '0-18' WHEN age <= 25 THEN '18-25'
              WHEN age <= 35 THEN '25-35' WHEN age <= 50 THEN '35-50' ELSE '50+' END AS age_band
  FROM (SELECT user_id, time, os, source, gender, age FROM feed_actions
        UNION ALL SELECT user_id, time, os, source, gender, age FROM message_actions)
), dates AS (SELECT CAST(unnest(range(DATE '2025-03-03', DATE '2025-04-07', INTERVAL 1 DAY)) AS DATE) AS event_date)
SELECT event_date, os, source, gender_label, age_band, count(DISTINCT user_id) FILTER (WHERE day = event_date),
       count(DISTINCT user_id) FILTER (WHERE day > event_date - 7), count(DISTINCT user_id)
FROM dates JOIN acts ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date, CUBE (os, source, gender_label, age_band)
"""


def test_estimates_are_near_exact_counts_when_added_in_steps(spark, sf001, tmp_path):
    feed = logs.read_feed(spark, f"{sf001}/feed_actions.parquet")
    messages = logs.read_messages(spark, f"{sf001}/message_actions.parquet")
    table = str(tmp_path / "summaries")
    before, after = (time_in_days("time", None, LAST), time_in_days("time", LAST, None))
    jobs.audience_cube_job(spark, feed.where(before), messages.where(before), table, FIRST, LAST - dt.timedelta(days=1))
    found = jobs.audience_cube_job(spark, feed.where(after), messages.where(after), table, FIRST, LAST)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in found.collect()}
    want = {r[:5]: r[5:] for r in duck(sf001).execute(EXACT).fetchall()}
    assert got.keys() == want.keys()
    for key, exact in want.items():
        for estimate, number in zip(got[key], exact):
            assert abs(estimate - number) <= max(2, 0.05 * number) and (number or not estimate), (key, got[key], exact)


def test_late_rows_are_taken_in_when_their_day_is_summed_up_again(spark, sf0001, tmp_path):
    feed = logs.read_feed(spark, f"{sf0001}/feed_actions.parquet")
    none, table = empty_messages(spark), str(tmp_path / "summaries")
    day = dt.date(2025, 3, 5)
    early = feed.where(F.pmod("user_id", F.lit(2)) == 0)
    jobs.audience_cube_job(spark, early, none, table, day, day)
    again = jobs.audience_cube_job(spark, feed, none, table, day, day + dt.timedelta(days=1), late_days=1)
    whole = jobs.audience_cube_job(spark, feed, none, str(tmp_path / "whole"), day, day + dt.timedelta(days=1))
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0


def test_no_rows_give_no_audience(spark, tmp_path):
    assert jobs.audience_cube_job(spark, empty_feed(spark), empty_messages(spark), str(tmp_path / "t"), FIRST, LAST).count() == 0
