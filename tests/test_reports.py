"""Report edge cases and the weekly-audience invariant."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import reports as R

from .helpers import empty_feed, feed_rows, message_rows


def test_weekly_invariant(spark, sf001):
    from feedlens.sources.logs import read_feed
    rows = {r.week: r for r in R.weekly_audience(read_feed(spark, f"{sf001}/feed_actions.parquet"), "2025-04-07").collect()}
    for w, r in rows.items():
        prev = rows.get(w - dt.timedelta(days=7))
        if prev is not None:
            assert r.retained - r.gone == prev.new + prev.retained


def test_new_gone_new(spark):
    feed = feed_rows(spark, [(1, 1, "view", "2025-03-03 10:00:00", 0, 20, "c", "iOS", "ads", 1),
                             (1, 1, "view", "2025-03-17 10:00:00", 0, 20, "c", "iOS", "ads", 1)])
    rows = {r.week: (r.new, r.retained, r.gone) for r in R.weekly_audience(feed, "2025-03-20", 60).collect()}
    assert rows == {dt.date(2025, 3, 3): (1, 0, 0), dt.date(2025, 3, 10): (0, 0, -1), dt.date(2025, 3, 17): (1, 0, 0)}


def test_top_posts_ties_by_lowest_id(spark):
    feed = feed_rows(spark, [(1, p, "like", "2025-04-06 10:00:00", 0, 20, "c", "iOS", "ads", 1) for p in (9, 3, 5)])
    assert [r.post_id for r in R.top_posts(feed, "2025-04-07", 2).collect()] == [3, 5]


def test_cities_compared_exactly(spark):
    feed = feed_rows(spark, [(u, 1, "view", "2025-04-06 10:00:00", 0, 20, c, "iOS", "ads", 1)
                             for u, c in [(1, "Oslo"), (2, "oslo"), (3, "Oslo "), (4, "Oslo"), (5, None)]])
    got = [(r.city, r.users) for r in R.top_cities(feed, "2025-04-07", 5).collect()]
    assert got == [("Oslo", 2), ("Oslo ", 1), ("oslo", 1)]


def test_source_missing_from_messages_gives_zero(spark):
    feed = feed_rows(spark, [(1, 1, "view", "2025-04-06 10:00:00", 0, 20, "c", "iOS", s, 1) for s in ("ads", "organic")])
    msgs = message_rows(spark, [(1, 2, "2025-04-06 10:00:00", 0, 20, "c", "iOS", "organic")])
    r = R.traffic_by_source(feed, msgs, "2025-04-07").collect()
    assert [(x.msg_ads, x.msg_organic, x.feed_ads, x.feed_organic) for x in r] == [(0, 1, 0, 1)]


def test_empty_digest(spark):
    assert R.daily_digest(empty_feed(spark), "2025-04-07").count() == 0


def test_digest_rounds_half_even(spark):
    feed = feed_rows(spark, [(1, 1, "like", "2025-04-06 10:00:00", 0, 20, "c", "iOS", "ads", 1)]
                     + [(1, 1, "view", "2025-04-06 10:00:00", 0, 20, "c", "iOS", "ads", 1)] * 8)
    r = R.daily_digest(feed, "2025-04-07").first()
    assert r.ctr == 0.125 and "0.1250" in r.message


def test_approximate_counts_within_error(spark, sf001):
    from feedlens.sources.logs import read_feed
    feed = read_feed(spark, f"{sf001}/feed_actions.parquet")
    exact = {r.event_date: r.dau for r in R.daily_feed_kpis(feed, "2025-04-07").collect()}
    approx = {r.event_date: r.dau for r in R.daily_feed_kpis(feed, "2025-04-07", exact=False).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)
    assert R.daily_feed_kpis(feed, "2025-04-07").where(F.col("views") == 0).count() == 0


def test_weekly_retention_week_zero_is_everyone(spark, sf001):
    from feedlens.operators.dashboards import weekly_retention
    from feedlens.sources.logs import read_feed
    rows = weekly_retention(read_feed(spark, f"{sf001}/feed_actions.parquet"), "2025-04-07").collect()
    zero = [r for r in rows if r.week_offset == 0]
    assert zero and all(r.active == r.cohort_users and r.share == 1.0 for r in zero)
    assert all(r.active <= r.cohort_users for r in rows)
