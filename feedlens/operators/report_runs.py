"""The product report for many run dates at once, from one pass over the logs per dataset.

What a report says about a day hardly depends on when it runs, so each day is computed once and then given to every run
that reports it. The rows are those of the functions of the same names in ``reports``, with the run date added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_action, monday, time_in_days, utc_date
from . import reports


def _for_runs(rows: DataFrame, day: str, runs: list[dt.date], oldest: int, newest: int) -> DataFrame:
    """Each row once for every run date of which its day lies ``oldest`` to ``newest`` days before."""
    return rows.withColumn("run_date", F.explode(F.filter(
        F.array(*map(F.lit, runs)), lambda run: F.col(day).between(F.date_sub(run, oldest), F.date_sub(run, newest)))))


def _best_of_day(rows: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    best = Window.partitionBy("event_date").orderBy(F.desc(measure), F.asc(key))
    return rows.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k).drop("_place")


def weekly_audience(feed: DataFrame, runs: list[dt.date], days: int = 60) -> DataFrame:
    """New, retained and gone users per run date and Monday week.

    Runs differ only in how much of their first and last week they see. Users are therefore counted by their first and
    last active day of a week and the days next to it in the weeks around; these few counts are then read by every run.
    """
    by_user = Window.partitionBy("user_id").orderBy("week")
    weeks = (feed.where(time_in_days("time", runs[0] - dt.timedelta(days=days), runs[-1] + dt.timedelta(days=1)))
             .select("user_id", utc_date("time").alias("day"))
             .groupBy("user_id", monday("day").alias("week")).agg(F.min("day").alias("first"), F.max("day").alias("last")))
    kinds = (weeks.select("week", "first", "last",
                          F.when(F.lag("week").over(by_user) == F.date_sub("week", 7), F.lag("last").over(by_user)).alias("before"),
                          F.when(F.lead("week").over(by_user) == F.date_add("week", 7), F.lead("first").over(by_user)).alias("after"))
             .groupBy("week", "first", "last", "before", "after").agg(F.count(F.lit(1)).alias("users")))
    run, users, none = F.col("run_date"), F.col("users"), F.lit(0).cast("long")
    start = F.date_sub(run, days)
    seen = kinds.withColumn("run_date", F.explode(F.array(*map(F.lit, runs)))).where((F.col("first") <= run) & (F.col("last") >= start))
    stayed, returns = F.coalesce(F.col("before") >= start, F.lit(False)), F.coalesce(F.col("after") <= run, F.lit(False))
    changes = seen.select("run_date", F.inline(F.array(
        F.struct(F.col("week"), F.when(stayed, none).otherwise(users).alias("new"), F.when(stayed, users).otherwise(none).alias("retained"), none.alias("gone")),
        F.struct(F.date_add("week", 7).alias("week"), none.alias("new"), none.alias("retained"), F.when(returns, none).otherwise(-users).alias("gone")))))
    return (changes.where(F.col("week") <= monday(run)).groupBy("run_date", "week")
            .agg(*(F.sum(c).alias(c) for c in ("new", "retained", "gone"))).where("new != 0 or retained != 0 or gone != 0"))


def product_reports(feed: DataFrame, messages: DataFrame, runs: list[dt.date]) -> dict[str, DataFrame]:
    """The six datasets of the product report for the given run dates, with the column run_date."""
    runs = sorted(runs)
    last = runs[-1]
    days = (last - runs[0]).days + 28
    yesterdays = feed.where(time_in_days("time", runs[0] - dt.timedelta(days=1), last)).withColumn("event_date", utc_date("time"))
    posts = yesterdays.groupBy("event_date", "post_id").agg(count_action("like").alias("likes"), count_action("view").alias("views"),
                                                             F.count(F.lit(1)).alias("events"))
    cities = yesterdays.where("city is not null").groupBy("event_date", "city").agg(F.count_distinct("user_id").alias("users"))
    return {
        "daily_product_kpis": _for_runs(reports.daily_product_kpis(feed, messages, last, days), "event_date", runs, 28, 1),
        "new_users": _for_runs(reports.new_users(feed, messages, last, days), "start_date", runs, 28, 0),
        "weekly_audience": weekly_audience(feed, runs),
        "top_posts": _for_runs(_best_of_day(posts, "likes", "post_id", 10), "event_date", runs, 1, 1).drop("event_date"),
        "top_cities": _for_runs(_best_of_day(cities, "users", "city", 5), "event_date", runs, 1, 1).drop("event_date"),
        "traffic_by_source": _for_runs(reports.traffic_by_source(feed, messages, last, days), "event_date", runs, 28, 1),
    }


#: The columns that name a row of each dataset; all others are measures.
ITEMS = {"daily_product_kpis": ["event_date"], "new_users": ["start_date", "product"], "weekly_audience": ["week"],
         "top_posts": ["post_id"], "top_cities": ["city"], "traffic_by_source": ["event_date"]}


def long_form(datasets: dict[str, DataFrame]) -> DataFrame:
    """All datasets in one table: run_date, dataset, item (what the row is about), measure and value."""
    tables = []
    for name, rows in datasets.items():
        measures = [c for c in rows.columns if c not in ("run_date", *ITEMS[name])]
        tables.append(rows.select(
            "run_date", F.lit(name).alias("dataset"), F.concat_ws(" ", *(F.col(c).cast("string") for c in ITEMS[name])).alias("item"),
            F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures)))))
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return found
