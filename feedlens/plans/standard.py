"""Every job and operator run over one folder of the product's tables with standard parameters.

Each function takes ``(spark, tables)``, where ``tables`` is a folder holding
``feed_actions.parquet``, ``message_actions.parquet``, ``slice_daily.parquet`` and
``metric_history.parquet``, and returns the job's result as a DataFrame. Jobs that write keep
their outputs in a new folder under the session's shared checkpoint folder.

The standard parameters describe one reporting run: reports for 2025-04-07 (so "yesterday" is
2025-04-06), the alert run of 2025-04-02 14:45 UTC, and the experiment weeks 2025-03-17..23
(A/A, arms 2 and 3) and 2025-03-24..30 (A/B, control 1 and treatment 2; second pair 0 and 3).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboards, etl, experiments, monitoring, reports, resampling, sessions
from ..sources import logs, sinks
from ..sources.schemas import SLICE_SCHEMA
from ..sources.workspace import checkpointed, new_folder
from ..streaming import jobs as streams
from ..streaming.profiles import keep_profile_periods
from . import jobs

AS_OF = dt.date(2025, 4, 7)
DAY = dt.date(2025, 4, 6)
ALERT_AS_OF = dt.datetime(2025, 4, 2, 14, 45, tzinfo=dt.timezone.utc)
HISTORY_AS_OF = dt.datetime(2025, 4, 7, 0, 0, tzinfo=dt.timezone.utc)
AB_START, AB_END = dt.date(2025, 3, 24), dt.date(2025, 3, 30)
AA_START, AA_END = dt.date(2025, 3, 17), dt.date(2025, 3, 23)
CONTROL, TREATMENT = 1, 2
PAIRS = ((1, 2), (0, 3))


def _feed(spark, tables):
    return logs.read_feed(spark, f"{tables}/feed_actions.parquet")


def _messages(spark, tables):
    return logs.read_messages(spark, f"{tables}/message_actions.parquet")


def _units(spark, tables, groups=(CONTROL, TREATMENT), start=AB_START, end=AB_END):
    return experiments.experiment_units(_feed(spark, tables), start, end, groups)


# Sources

def read_feed(spark: SparkSession, tables: str) -> DataFrame:
    return _feed(spark, tables)


def read_messages(spark: SparkSession, tables: str) -> DataFrame:
    return _messages(spark, tables)


# Reports

def daily_feed_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_feed_kpis(_feed(spark, tables), AS_OF, 7)


def approx_daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_feed_kpis(_feed(spark, tables), AS_OF, 7, exact=False)


def daily_digest(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_digest(_feed(spark, tables), AS_OF)


def daily_product_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_product_kpis(_feed(spark, tables), _messages(spark, tables), AS_OF, 28)


def approx_product_kpis(spark: SparkSession, tables: str) -> DataFrame:
    return reports.daily_product_kpis(_feed(spark, tables), _messages(spark, tables), AS_OF, 28, exact=False)


def new_users(spark: SparkSession, tables: str) -> DataFrame:
    return reports.new_users(_feed(spark, tables), _messages(spark, tables), AS_OF, 28)


def weekly_audience(spark: SparkSession, tables: str) -> DataFrame:
    return reports.weekly_audience(_feed(spark, tables), AS_OF, 60)


def top_posts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_posts(_feed(spark, tables), AS_OF, 10)


def top_cities(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_cities(_feed(spark, tables), AS_OF, 5)


def traffic_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return reports.traffic_by_source(_feed(spark, tables), _messages(spark, tables), AS_OF, 28)


def approx_weekly_users(spark: SparkSession, tables: str) -> DataFrame:
    return reports.weekly_active_users(_feed(spark, tables), _messages(spark, tables), exact=False)


# Daily ETL

def user_feed_activity(spark: SparkSession, tables: str) -> DataFrame:
    return etl.user_feed_activity(_feed(spark, tables), DAY)


def user_message_activity(spark: SparkSession, tables: str) -> DataFrame:
    return etl.user_message_activity(_messages(spark, tables), DAY)


def user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    return etl.user_profiles(_feed(spark, tables), _messages(spark, tables))


def user_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    return etl.user_daily_activity(_feed(spark, tables), _messages(spark, tables), DAY)


def label_demographics(spark: SparkSession, tables: str) -> DataFrame:
    return etl.label_demographics(etl.user_daily_activity(_feed(spark, tables), _messages(spark, tables), DAY))


def activity_slices(spark: SparkSession, tables: str) -> DataFrame:
    return etl.daily_slices(_feed(spark, tables), _messages(spark, tables), DAY)


def user_activity_history(spark: SparkSession, tables: str) -> DataFrame:
    out = jobs.user_activity_history_job(spark, _feed(spark, tables), _messages(spark, tables),
                                         new_folder(spark, "user_activity_history"))
    return out.select(*etl.ACTIVITY_COLUMNS, "gender_label", "age_band")


# Sinks

def write_daily(spark: SparkSession, tables: str) -> DataFrame:
    feed, msgs = _feed(spark, tables), _messages(spark, tables)
    target = new_folder(spark, "write_daily")
    for day in (dt.date(2025, 4, 5), dt.date(2025, 4, 6), dt.date(2025, 4, 6)):
        sinks.write_daily(etl.daily_slices(feed, msgs, day), target, day)
    return sinks.read_partitioned(spark, target, SLICE_SCHEMA)


def export_csv(spark: SparkSession, tables: str) -> DataFrame:
    path = new_folder(spark, "export_csv")
    sinks.export_csv(reports.daily_feed_kpis(_feed(spark, tables), AS_OF, 7), path)
    return sinks.read_csv(spark, path, jobs.KPI_SCHEMA)


def publish(spark: SparkSession, tables: str) -> DataFrame:
    feed = _feed(spark, tables)
    target = new_folder(spark, "publish")
    for run in (dt.date(2025, 4, 6), AS_OF, AS_OF):
        sinks.publish({"daily_digest": reports.daily_digest(feed, run)}, target, run)
    return (spark.read.parquet(f"{target}/daily_digest")
            .select("run_date", "event_date", "likes", "views", "ctr", "dau", "message"))


# Jobs

def feed_digest_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.feed_digest_job(spark, _feed(spark, tables), AS_OF, new_folder(spark, "feed_digest"))


def product_report_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.product_report_job(spark, _feed(spark, tables), _messages(spark, tables), AS_OF,
                                   new_folder(spark, "product_report"))


def report_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.report_backfill_job(spark, _feed(spark, tables), _messages(spark, tables), new_folder(spark, "report_backfill"),
                                    dt.date(2025, 3, 4), AS_OF)


def _slice_table(spark, tables) -> str:
    table = new_folder(spark, "slice_daily")
    jobs.copy_table(logs.read_slices(spark, f"{tables}/slice_daily.parquet"), table, "event_date")
    return table


def daily_slices_job(spark: SparkSession, tables: str) -> DataFrame:
    table = _slice_table(spark, tables)
    return jobs.daily_slices_job(spark, _feed(spark, tables), _messages(spark, tables), table, dt.date(2025, 3, 4))


def slices_backfill_job(spark: SparkSession, tables: str) -> DataFrame:
    table = _slice_table(spark, tables)
    return jobs.slices_backfill_job(spark, _feed(spark, tables), _messages(spark, tables), table,
                                    new_folder(spark, "slices_backfill_state"))


def alert_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.alert_job(spark, _feed(spark, tables), _messages(spark, tables), ALERT_AS_OF,
                          new_folder(spark, "alert_job"))["alerts"]


def alert_series(spark: SparkSession, tables: str) -> DataFrame:
    as_of = dt.datetime(2025, 4, 2, 14, 15, tzinfo=dt.timezone.utc)
    return jobs.alert_job(spark, _feed(spark, tables), _messages(spark, tables), as_of,
                          new_folder(spark, "alert_series"))["series"]


def log_cleanup_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.log_cleanup_job(spark, {"feed": _feed(spark, tables), "messenger": _messages(spark, tables)},
                                new_folder(spark, "clean_logs"))


def audience_cube_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.audience_cube_job(spark, _feed(spark, tables), _messages(spark, tables), new_folder(spark, "audience"),
                                  dt.date(2025, 3, 3), DAY)


def _history_table(spark, tables) -> str:
    table = new_folder(spark, "metric_history")
    jobs.store_history(logs.read_history(spark, f"{tables}/metric_history.parquet"), table)
    return table


def metric_history_upsert(spark: SparkSession, tables: str) -> DataFrame:
    table = _history_table(spark, tables)
    as_of = dt.datetime(2025, 3, 3, 12, 0, tzinfo=dt.timezone.utc)
    return jobs.metric_history_upsert_job(spark, _feed(spark, tables), _messages(spark, tables), table, as_of)


def ab_test_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.ab_test_job(spark, _feed(spark, tables), new_folder(spark, "ab_test"), AB_START, AB_END,
                            CONTROL, TREATMENT)


def aa_test_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.aa_test_job(spark, _feed(spark, tables), new_folder(spark, "aa_test"), AA_START, AA_END, 2, 3)


def test_calibration_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.test_calibration_job(spark, _feed(spark, tables), new_folder(spark, "test_calibration"), AA_START, AA_END, (2, 3))


def linearized_test_job(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.linearized_test_job(_feed(spark, tables), AB_START, AB_END, ((0, 3), (1, 2)))


# Monitoring

def _alert_series(spark, tables, fill_gaps=False):
    return monitoring.interval_metrics(_feed(spark, tables), _messages(spark, tables), ALERT_AS_OF, 240,
                                       fill_gaps=fill_gaps)


def interval_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return _alert_series(spark, tables)


def sigma_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.sigma_bounds(_alert_series(spark, tables))


def detect_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.detect_anomalies(_alert_series(spark, tables))


def detect_anomalies_filled(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.detect_anomalies(_alert_series(spark, tables, fill_gaps=True))


def anomaly_history(spark: SparkSession, tables: str) -> DataFrame:
    series = monitoring.interval_metrics(_feed(spark, tables), _messages(spark, tables), HISTORY_AS_OF, None)
    return monitoring.anomaly_history(series)


def segment_anomaly_history(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.segment_anomaly_history(_feed(spark, tables))


# Streaming

def stream_interval_metrics(spark: SparkSession, tables: str) -> DataFrame:
    work = new_folder(spark, "stream_interval_metrics")
    return streams.stream_interval_metrics(spark, f"{tables}/feed_actions.parquet",
                                           f"{tables}/message_actions.parquet", f"{work}/sink", f"{work}/checkpoint")


def stream_alerts_job(spark: SparkSession, tables: str) -> DataFrame:
    work = new_folder(spark, "stream_alerts")
    history = _history_table(spark, tables)
    return streams.stream_alerts(spark, f"{tables}/feed_actions.parquet", f"{tables}/message_actions.parquet",
                                 history, f"{work}/alerts", f"{work}/state", f"{work}/checkpoint")


def stream_daily_kpis(spark: SparkSession, tables: str) -> DataFrame:
    work = new_folder(spark, "stream_daily_kpis")
    return streams.stream_daily_kpis(spark, f"{tables}/feed_actions.parquet", f"{work}/kpis", f"{work}/state",
                                     f"{work}/checkpoint")


def stream_slices_upsert(spark: SparkSession, tables: str) -> DataFrame:
    work = new_folder(spark, "stream_slices")
    table = _slice_table(spark, tables)
    return streams.stream_slices(spark, f"{tables}/feed_actions.parquet", f"{tables}/message_actions.parquet",
                                 table, f"{work}/state", f"{work}/checkpoint")


def profile_history_job(spark: SparkSession, tables: str) -> DataFrame:
    work = new_folder(spark, "profile_history")
    return keep_profile_periods(spark, f"{tables}/feed_actions.parquet", f"{tables}/message_actions.parquet",
                                f"{work}/periods", f"{work}/checkpoint").drop("last_seen")


# Experiments

def experiment_units(spark: SparkSession, tables: str) -> DataFrame:
    return _units(spark, tables)


def group_ctr(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.group_ctr(_units(spark, tables, (0, 1, 2, 3)))


def welch_ttest(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.welch_ttest(_units(spark, tables), "ctr", CONTROL, TREATMENT)


def smoothed_ctr(spark: SparkSession, tables: str) -> DataFrame:
    return (experiments.smoothed_ctr(_units(spark, tables), 5.0)
            .select("exp_group", "user_id", "likes", "views", "smoothed_ctr"))


def smoothed_ttest(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.smoothed_ttest(_units(spark, tables), CONTROL, TREATMENT, 5.0)


def mann_whitney(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.mann_whitney(_units(spark, tables), "ctr", TREATMENT, CONTROL, "less")


def prob_superiority(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.prob_superiority(_units(spark, tables), "ctr", CONTROL, TREATMENT)


def sampled_prob_superiority(spark: SparkSession, tables: str) -> DataFrame:
    return resampling.sampled_prob_superiority(_units(spark, tables), CONTROL, TREATMENT, 10000, 0)


def ctr_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.histogram(_units(spark, tables), "ctr", [CONTROL, TREATMENT], bins=100)


def bucket_ctr(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.bucket_ctr(_units(spark, tables), 50)


def bucket_tests(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.bucket_tests(_units(spark, tables), CONTROL, TREATMENT, 50)


def poisson_bootstrap(spark: SparkSession, tables: str) -> DataFrame:
    return resampling.poisson_bootstrap(_units(spark, tables), 2000, 0)


def bootstrap_summary(spark: SparkSession, tables: str) -> DataFrame:
    return resampling.bootstrap_summary(resampling.poisson_bootstrap(_units(spark, tables), 2000, 0),
                                        CONTROL, TREATMENT)


def bootstrap_difference(spark: SparkSession, tables: str) -> DataFrame:
    return resampling.bootstrap_difference(resampling.poisson_bootstrap(_units(spark, tables), 2000, 0),
                                           CONTROL, TREATMENT)


def aa_resample_tests(spark: SparkSession, tables: str) -> DataFrame:
    units = _units(spark, tables, (2, 3), AA_START, AA_END)
    return resampling.aa_resample_tests(units, 2, 3, 10000, 500, 0)


def linearized_likes(spark: SparkSession, tables: str) -> DataFrame:
    return (experiments.linearized_likes(_units(spark, tables), CONTROL)
            .select("exp_group", "user_id", "likes", "views", "linearized_likes"))


def linearized_ttest(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.linearized_ttest(_units(spark, tables), CONTROL, TREATMENT)


def ratio_delta_ttest(spark: SparkSession, tables: str) -> DataFrame:
    units = _units(spark, tables, [arm for pair in PAIRS for arm in pair])
    first, second = (experiments.ratio_delta_ttest(units, *pair) for pair in PAIRS)
    return first.union(second)


def cuped_ttest(spark: SparkSession, tables: str) -> DataFrame:
    feed = _feed(spark, tables)
    units = checkpointed(experiments.experiment_units(feed, AB_START, AB_END, [arm for pair in PAIRS for arm in pair]))
    before = checkpointed(experiments.user_ctr(feed, AA_START, AA_END))
    first, second = (experiments.cuped_ttest(units, before, *pair) for pair in PAIRS)
    return first.union(second)


def experiment_segments(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.experiment_segments(_feed(spark, tables), AB_START, AB_END, CONTROL, TREATMENT)


def experiment_histograms(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.metric_histograms(checkpointed(_units(spark, tables, [arm for pair in PAIRS for arm in pair])), PAIRS)


def auto_histograms(spark: SparkSession, tables: str) -> DataFrame:
    same = _units(spark, tables, (2, 3), AA_START, AA_END)
    tested = checkpointed(_units(spark, tables, (0, 1, 2, 3)))
    values = experiments.metric_values(same, "ctr", 2, 3)
    for metric, a, b in (("ctr", 1, 2), ("ctr", 0, 3), ("smoothed_ctr", 1, 2), ("bucket_ctr", 1, 2),
                         ("linearized_likes", 1, 2), ("linearized_likes", 0, 3)):
        values = values.union(experiments.metric_values(tested, metric, a, b))
    return experiments.auto_histograms(checkpointed(values))


def experiment_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.experiment_scorecard(_feed(spark, tables), AB_START, AB_END, PAIRS, 5.0, 50)


def sample_ratio_check(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.sample_ratio_check(_feed(spark, tables), AB_START, AB_END, (0, 1, 2, 3))


def cumulative_ab_tests(spark: SparkSession, tables: str) -> DataFrame:
    return experiments.cumulative_ab_tests(_feed(spark, tables), AB_START, AB_END, CONTROL, TREATMENT)


# Dashboards

def feed_intraday(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.feed_intraday(_feed(spark, tables), dt.date(2025, 4, 2))


def daily_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return sessions.daily_sessions(_feed(spark, tables), _messages(spark, tables))


def rolling_audience(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.rolling_audience(_feed(spark, tables), _messages(spark, tables))


def feed_overview(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.feed_overview(_feed(spark, tables), "week")


def product_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.product_overlap(_feed(spark, tables), _messages(spark, tables))


def retention_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.retention_by_source(_feed(spark, tables), AS_OF, (1, 7, 28))


def weekly_retention(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.weekly_retention(_feed(spark, tables), AS_OF, 8)


def campaign_cohort(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.campaign_cohort(_feed(spark, tables), dt.date(2025, 3, 10), "ads", AS_OF)


def outage_segments(spark: SparkSession, tables: str) -> DataFrame:
    return dashboards.outage_segments(_feed(spark, tables), dt.date(2025, 4, 2), ("os", "source", "city"), 7)

