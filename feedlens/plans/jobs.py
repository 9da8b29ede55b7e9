"""The scheduled jobs of the product: feed digest, product report, daily slices and their
backfill, the 15-minute alert run, the metric-history merge, and the experiment analyses.

Each job writes to folders it is given and replaces whole partitions, so a rerun for the same
date replaces that run's outputs and touches nothing else. Jobs that read and rewrite the same
table materialise the new rows first with ``checkpoint()`` in the shared folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_date, as_instant, utc_date
from ..operators import audience, etl, experiments, monitoring, report_runs, reports, resampling
from ..sources import logs, releases, sinks
from ..sources.schemas import FEED_SCHEMA, HISTORY_SCHEMA, MESSAGE_ALIASES, MESSAGE_SCHEMA, SLICE_SCHEMA
from ..sources.workspace import checkpointed, dealt, new_folder, path_exists

KPI_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("likes", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("ctr", T.DoubleType()),
    T.StructField("dau", T.LongType()),
])


def read_published(spark: SparkSession, target: str, name: str, run_date, column: str = "run_date") -> DataFrame:
    df = spark.read.parquet(f"{target}/{name}")
    return df.where(F.col(column) == F.lit(run_date)).drop(column)


def feed_digest_job(spark: SparkSession, feed: DataFrame, as_of, out: str) -> DataFrame:
    """Seven days of feed KPIs as CSV plus yesterday's digest, published under run_date = as_of."""
    run = as_date(as_of)
    kpis = reports.daily_feed_kpis(feed, run, 7)
    sinks.export_csv(kpis, f"{out}/csv/run_date={run}")
    sinks.publish({"feed_kpis": kpis, "digest": reports.daily_digest(feed, run)}, out, run)
    return read_published(spark, out, "feed_kpis", run).select(*KPI_SCHEMA.fieldNames())


def product_report_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of, out: str) -> DataFrame:
    """The six product report datasets, published together under run_date = as_of."""
    run = as_date(as_of)
    datasets = {
        "daily_product_kpis": reports.daily_product_kpis(feed, messages, run, 28),
        "new_users": reports.new_users(feed, messages, run, 28),
        "weekly_audience": reports.weekly_audience(feed, run, 60),
        "top_posts": reports.top_posts(feed, run, 10),
        "top_cities": reports.top_cities(feed, run, 5),
        "traffic_by_source": reports.traffic_by_source(feed, messages, run, 28),
    }
    sinks.publish(datasets, out, run)
    return read_published(spark, out, "daily_product_kpis", run)


def report_backfill_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, out: str, first, last,
                        dates_per_batch: int = 35, max_batches: int | None = None) -> DataFrame:
    """The product reports of all run dates from ``first`` to ``last``, each released as a whole; returned in long form.

    Dates already released from the logs' present files are skipped, so a stopped job goes on where it was; once log
    files have come or gone, all dates are made and replaced anew. ``max_batches`` bounds the work of one invocation.
    """
    source = input_digest(feed, messages)
    done = {run for run, (made_from, _) in releases.released(spark, out).items() if made_from == source}
    runs = [as_date(first) + dt.timedelta(days=i) for i in range((as_date(last) - as_date(first)).days + 1)]
    todo = [run for run in runs if run not in done]
    for batch in [todo[i:i + dates_per_batch] for i in range(0, len(todo), dates_per_batch)][:max_batches]:
        releases.release(report_runs.product_reports(feed, messages, batch), out, batch, source)
    schemas = {name: T.StructType([f for f in rows.schema if f.name != "run_date"])
               for name, rows in report_runs.product_reports(feed, messages, runs).items()}
    return report_runs.long_form(releases.read_released(spark, out, schemas))


def copy_table(df: DataFrame, target: str, column: str) -> None:
    """Store an existing table as a partitioned table that jobs can replace partitions of."""
    df.write.mode("overwrite").partitionBy(column).parquet(target)


def daily_slices_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str, day,
                     periods: DataFrame | None = None) -> DataFrame:
    """Replace one day of the slice table with that day's slices; other days stay as they are.

    A user's profile is the latest one up to the day's end. It comes from the table of profile ``periods``, kept by
    ``streaming.profiles``, so that only the day's rows are read; without that table the logs are read back to their begin.
    """
    d = as_date(day)
    sinks.replace_partition(etl.daily_slices(feed, messages, d, periods), table, "event_date", d)
    return sinks.read_partitioned(spark, table, SLICE_SCHEMA)


def input_digest(*tables: DataFrame) -> str:
    """A digest of the files behind the tables. Files that Spark writes never share a name, so any change shows."""
    return hashlib.sha256("\n".join(file for table in tables for file in sorted(table.inputFiles())).encode()).hexdigest()[:16]


def slices_backfill_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str, state: str,
                        days_per_batch: int = 7, max_batches: int | None = None) -> DataFrame:
    """Rebuild the slice table for every logged day, in batches of days, resumably.

    1. The labelled per-user activity of all days is written once, partitioned by day, to ``activity`` in a folder of
       ``state`` that belongs to the logs' present files. A restart reuses it once it is complete. If files have come
       or gone since, everything is done anew, as a late row can change any later day.
    2. Days are processed in batches: each batch's slices replace those days' partitions, and
       the batch's days are then appended to ``done`` beside it. A restarted run skips done days.
    ``max_batches`` bounds the work of one invocation; run again to continue.
    """
    folder = f"{state}/{input_digest(feed, messages)}"
    activity_path = f"{folder}/activity"
    if not path_exists(spark, f"{activity_path}/_SUCCESS"):
        activity = etl.label_demographics(etl.activity_history(feed, messages, keep=checkpointed))
        activity.write.mode("overwrite").partitionBy("event_date").parquet(activity_path)
    activity = spark.read.parquet(activity_path)
    done = set()
    if path_exists(spark, f"{folder}/done/_SUCCESS"):
        done = {r.event_date for r in spark.read.parquet(f"{folder}/done").collect()}
    # one row for each calendar day
    todo = sorted({r.event_date for r in activity.select("event_date").distinct().collect()} - done)
    for batch in [todo[i:i + days_per_batch] for i in range(0, len(todo), days_per_batch)][:max_batches]:
        sinks.replace_partitions(etl.activity_slices(activity.where(F.col("event_date").isin(batch))), table, "event_date")
        (spark.createDataFrame([(d,) for d in batch], "event_date date")
         .write.mode("append").parquet(f"{folder}/done"))
    return sinks.read_partitioned(spark, table, SLICE_SCHEMA)


def user_activity_history_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str) -> DataFrame:
    """Labelled per-user daily activity for every logged day, partitioned by event_date."""
    sinks.replace_partitions(etl.label_demographics(etl.activity_history(feed, messages, keep=checkpointed)), target, "event_date")
    return spark.read.parquet(target)


def alert_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, as_of, out: str, k: float = 3.0) -> dict[str, DataFrame]:
    """A 15-minute run: ``alerts`` of the latest bucket and the four-hour ``series`` behind each of them.

    Both are published under run_time = as_of, replacing an earlier run of that time, and returned as read back.
    """
    key = as_instant(as_of).strftime("%Y%m%d%H%M")
    series = checkpointed(monitoring.interval_metrics(feed, messages, as_of, 240))
    alerts = checkpointed(monitoring.detect_anomalies(series, monitoring.METRICS, k))
    found = {"alerts": alerts, "series": monitoring.alert_series(series, alerts)}
    for name, rows in found.items():
        sinks.replace_partition(rows.withColumn("run_time", F.lit(key)), f"{out}/{name}", "run_time", key)
    return {name: spark.read.schema(rows.schema).parquet(f"{out}/{name}/run_time={key}") for name, rows in found.items()}


def log_cleanup_job(spark: SparkSession, stored_logs: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes each log without redelivered rows to ``out/<name>`` and reports on it per UTC day.

    Rows are the same if all columns are equal, nulls included. repeated_rows is what was removed; missing_os,
    missing_city and odd_age (missing, 0 or below, above 200) count the rows that stay.
    """
    reports_of = []
    for name, log in stored_logs.items():
        dealt(log, log.count(), *log.columns).distinct().write.mode("overwrite").parquet(f"{out}/{name}")
        clean = spark.read.schema(log.schema).parquet(f"{out}/{name}")
        day = utc_date("time").alias("event_date")
        stored = log.groupBy(day).agg(F.count(F.lit(1)).alias("stored_rows"))
        kept = clean.groupBy(day).agg(
            F.count(F.lit(1)).alias("_kept"), F.count_if(F.col("os").isNull()).alias("missing_os"),
            F.count_if(F.col("city").isNull()).alias("missing_city"),
            F.count_if(F.coalesce((F.col("age") <= 0) | (F.col("age") > 200), F.lit(True))).alias("odd_age"))
        reports_of.append(stored.join(kept, "event_date").select(
            F.lit(name).alias("log"), "event_date", "stored_rows", (F.col("stored_rows") - F.col("_kept")).alias("repeated_rows"),
            "missing_os", "missing_city", "odd_age"))
    return reduce(DataFrame.unionByName, reports_of)


def catalog_slices_job(spark: SparkSession, source: str, target: str, as_of) -> DataFrame:
    """Daily slices between catalog tables: reads feed_actions and message_actions of the database ``source``
    and replaces the day before ``as_of`` in the table ``target`` (database.table).

    A missing target is created, partitioned by event_date; an existing one must be partitioned so. Only the
    day's partition is replaced, also when the day has no rows.
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    feed = logs.conform(spark.table(f"{source}.feed_actions"), FEED_SCHEMA)
    messages = logs.conform(spark.table(f"{source}.message_actions"), MESSAGE_SCHEMA, MESSAGE_ALIASES)
    if not spark.catalog.tableExists(target):
        spark.createDataFrame([], SLICE_SCHEMA).write.partitionBy("event_date").saveAsTable(target)
    columns = [c for c in SLICE_SCHEMA.fieldNames() if c != "event_date"]
    spark.sql(f"INSERT OVERWRITE {target} PARTITION (event_date = DATE'{day}') ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {{slices}}",
              slices=etl.daily_slices(feed, messages, day))
    return spark.table(target).select(*SLICE_SCHEMA.fieldNames())


def audience_cube_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str, first, last, late_days: int = 0) -> DataFrame:
    """Daily, 7-day and 28-day audience of each date from ``first`` to ``last`` for every mix of user attributes.

    The summaries of days not yet in ``table`` are added to it. Log rows of earlier days are read only for the
    ``late_days`` days before the first new one, which takes in rows that arrived after their day was summed up.
    """
    start, end = as_date(first), as_date(last)
    stored = {row.event_date for row in sinks.read_partitioned(spark, table, audience.SUMMARY_SCHEMA).select("event_date").distinct().collect()}
    missing = [day for day in (start + dt.timedelta(days=i) for i in range((end - start).days + 1)) if day not in stored]
    if missing:
        fresh = audience.daily_summaries(feed, messages, missing[0] - dt.timedelta(days=late_days), missing[-1])
        sinks.replace_partitions(fresh, table, "event_date")
    return audience.audience_cube(sinks.read_partitioned(spark, table, audience.SUMMARY_SCHEMA), start, end)


def _history_rows(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_SCHEMA.fieldNames(), utc_date("bucket").alias("bucket_date"))


def store_history(history: DataFrame, table: str) -> None:
    copy_table(_history_rows(history), table, "bucket_date")


def read_history_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*HISTORY_SCHEMA.fieldNames())


def upsert_history(spark: SparkSession, table: str, fresh: DataFrame, merged: str) -> None:
    """Merge fresh bucket rows into the history table by bucket.

    The rewritten days are first stored whole in the folder ``merged``. If the job dies while they are put
    in place, a rerun with the same folder takes them from there, so the rows that were kept are not lost.

    Only the days that hold fresh buckets are rewritten. Within them, rows of other buckets stay
    as they are (repeats included) and each fresh bucket appears once.
    """
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        fresh = _history_rows(fresh).persist()
        days = [r[0] for r in fresh.select("bucket_date").distinct().collect()]
        current = spark.read.parquet(table).where(F.col("bucket_date").isin(days))
        kept = current.join(fresh.select("bucket").distinct(), "bucket", "left_anti")
        kept.unionByName(fresh).write.mode("overwrite").parquet(merged)
        fresh.unpersist()
    sinks.replace_partitions(spark.read.parquet(merged), table, "bucket_date")


def metric_history_upsert_job(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str, as_of) -> DataFrame:
    fresh = monitoring.interval_metrics(feed, messages, as_of, None)
    upsert_history(spark, table, fresh, new_folder(spark, "merged-history"))
    return read_history_table(spark, table)


def ab_test_job(spark: SparkSession, feed: DataFrame, out: str, start="2025-03-24", end="2025-03-30",
                control: int = 1, treatment: int = 2, alpha: float = 5.0, buckets: int = 50,
                n_bootstrap: int = 2000, seed: int = 0) -> DataFrame:
    """A/B tests of one arm pair; bootstrap replicates, their summary and ctr histograms are
    written beside the returned test table."""
    units = checkpointed(experiments.experiment_units(feed, start, end, [control, treatment]))
    reps = resampling.poisson_bootstrap(units, n_bootstrap, seed)
    reps.write.mode("overwrite").parquet(f"{out}/bootstrap")
    reps = spark.read.parquet(f"{out}/bootstrap")
    resampling.bootstrap_summary(reps, control, treatment).write.mode("overwrite").parquet(f"{out}/bootstrap_summary")
    experiments.histogram(units, "ctr", [control, treatment]).write.mode("overwrite").parquet(f"{out}/ctr_histogram")
    ranks = (experiments.bucket_tests(units, control, treatment, buckets).where(F.col("test") == "mann_whitney")
             .withColumn("test", F.lit("bucket_mann_whitney")))
    tests = (experiments.ab_tests(units, control, treatment, alpha, buckets)
             .where(F.col("test") != "linearized_welch").drop("effect").unionByName(ranks))
    tests.write.mode("overwrite").parquet(f"{out}/tests")
    return spark.read.parquet(f"{out}/tests")


def aa_test_job(spark: SparkSession, feed: DataFrame, out: str, start="2025-03-17", end="2025-03-23",
                a: int = 2, b: int = 3, n_tests: int = 10000, size: int = 500, alpha: float = 0.05,
                seed: int = 0) -> DataFrame:
    """Resampled A/A t-tests, a 100-bin histogram of their p-values, and the false-positive rate."""
    units = experiments.experiment_units(feed, start, end, [a, b])
    resampling.aa_resample_tests(units, a, b, n_tests, size, seed).write.mode("overwrite").parquet(f"{out}/tests")
    tests = spark.read.parquet(f"{out}/tests")
    hist = experiments.histogram(tests.withColumn("exp_group", F.lit(0)), "p_value", [0], bins=100).drop("exp_group")
    hist.write.mode("overwrite").parquet(f"{out}/p_value_histogram")
    return resampling.aa_false_positive_rate(tests, alpha)


def test_calibration_job(spark: SparkSession, feed: DataFrame, out: str, start="2025-03-17", end="2025-03-23", arms=(2, 3),
                         n_tests: int = 10000, size: int = 500, lifts=(0.0, 0.25), alpha: float = 5.0, seed: int = 0) -> DataFrame:
    """How often each A/B test rejects when both samples come from the same untreated users, with and without a planted lift.

    Without a lift a sound test rejects about 5 % of the time; with one, the more the better. The drawn samples and all
    p-values are kept in ``out``.
    """
    units = experiments.experiment_units(feed, start, end, arms)
    resampling.draw_sample_pairs(units, n_tests, size, seed).write.mode("overwrite").parquet(f"{out}/samples")
    resampling.calibration_tests(spark.read.parquet(f"{out}/samples"), lifts, alpha).write.mode("overwrite").parquet(f"{out}/tests")
    return resampling.rejection_rates(spark.read.parquet(f"{out}/tests"), lifts)


def linearized_test_job(feed: DataFrame, start="2025-03-24", end="2025-03-30", pairs=((0, 3), (1, 2))) -> DataFrame:
    """For each (control, treatment) pair: the plain ctr Welch test and the linearized-likes test."""
    arms = sorted({g for p in pairs for g in p})
    units = checkpointed(experiments.experiment_units(feed, start, end, arms))
    out = None
    for control, treatment in pairs:
        def cols(name, control=control, treatment=treatment):
            return [F.lit(control).alias("control"), F.lit(treatment).alias("treatment"),
                    F.lit(name).alias("metric"), F.col("n_a").alias("n_control"),
                    F.col("n_b").alias("n_treatment"), "t", "dof", "p_value"]

        ctr = experiments.welch_ttest(units, "ctr", control, treatment).select(*cols("ctr"))
        lin = experiments.linearized_ttest(units, control, treatment).select(*cols("linearized_likes"))
        both = ctr.unionByName(lin)
        out = both if out is None else out.unionByName(both)
    return out

