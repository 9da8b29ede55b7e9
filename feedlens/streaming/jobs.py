"""Streaming versions of the alerting and daily-table jobs.

Sources are parquet folders read as streams under the declared log schemas. Every query keeps
its progress in a checkpoint folder, and every sink is written per micro-batch in a way that a
replayed batch overwrites its own output, so a restart neither loses nor repeats rows.

* ``stream_interval_metrics``: each 15-minute bucket is written once, by the batch with which the
  latest time minus the lateness, the smaller over both logs, passes its end.
* ``stream_alerts``, ``stream_daily_kpis`` and ``stream_slices``: no row is dropped for lateness. Each batch is
  compacted to per-day partial aggregates stored under (event_date, batch_id); the days it
  touches are then recomputed from all stored parts and their partitions replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import count_action, floor_time, ratio, utc_date
from ..operators import etl, monitoring
from ..plans import jobs
from ..sources import sinks
from ..sources.logs import stream_feed, stream_messages
from ..sources.schemas import ALERT_SCHEMA, HISTORY_SCHEMA, SLICE_SCHEMA
from ..sources.workspace import ROWS_PER_TASK, dealt, path_exists


def _run(writer, trigger_once: bool = True):
    q = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    q.awaitTermination()
    return q


def _actions(spark: SparkSession, feed_path: str, messages_path: str) -> DataFrame:
    """Both logs as one stream (time, user_id, action); a message is the action 'msg'."""
    return (stream_feed(spark, feed_path).select("time", "user_id", "action")
            .unionByName(stream_messages(spark, messages_path).select("time", "user_id", F.lit("msg").alias("action"))))


def _user_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """What each user did per bucket, from rows of (bucket, user_id, action). ``keys`` are more columns to group by."""
    return (rows.groupBy(*keys, "bucket", "user_id")
            .agg(count_action("view").alias("views"), count_action("like").alias("likes"),
                 F.max(F.col("action") == "msg").alias("has_msg"), F.max(F.col("action") != "msg").alias("has_feed")))


def _summed(counts: DataFrame) -> DataFrame:
    """One row per bucket and user from several user counts."""
    return counts.groupBy("bucket", "user_id").agg(*(F.sum(c).alias(c) for c in ("views", "likes")),
                                                   *(F.max(c).alias(c) for c in ("has_msg", "has_feed")))


def _bucket_metrics(users: DataFrame) -> DataFrame:
    """The metrics of each bucket, from one row per bucket and user."""
    return (users.groupBy("bucket")
            .agg(F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"),
                 F.count_if("has_msg").alias("msg_users"), F.count_if(F.col("has_feed") & ~F.col("has_msg")).alias("feed_only_users"))
            .withColumn("ctr", ratio("likes", "views")).select(*HISTORY_SCHEMA.fieldNames()))


def _closed(seen: list[int | None], lateness: str) -> Column:
    """Whether a bucket is closed once these latest times of the logs (microseconds) have been seen."""
    if None in seen:
        return F.lit(False)
    return F.col("bucket") + F.expr("INTERVAL 15 MINUTES") <= F.timestamp_micros(F.lit(min(seen))) - F.expr(f"INTERVAL {lateness}")


def stream_interval_metrics(spark: SparkSession, feed_path: str, messages_path: str, sink: str,
                            checkpoint: str, lateness: str = "15 minutes") -> DataFrame:
    """Append each closed bucket once to a parquet sink; returns the sink read back.

    A bucket is closed when the latest times of both logs, less the lateness, have passed its end. Each batch writes the
    buckets that it closes; later rows of these are dropped. Only the users of buckets still open are stored for the next
    batch, in the checkpoint folder.
    """
    latest = "feed bigint, messages bigint"

    def update(batch: DataFrame, batch_id: int) -> None:
        is_message, time = F.col("action") == "msg", F.unix_micros("time")
        *new, number = batch.agg(F.max(F.when(~is_message, time)), F.max(F.when(is_message, time)), F.count("*")).first()
        rows = batch.select(floor_time("time").alias("bucket"), "user_id", "action").where("bucket is not null")
        seen, still_open = new, None
        if batch_id:
            before = [*spark.read.schema(latest).parquet(f"{checkpoint}/latest/{batch_id - 1}").first()]
            seen = [max((t for t in times if t is not None), default=None) for times in zip(before, new)]
            still_open = spark.read.parquet(f"{checkpoint}/open/{batch_id - 1}")
            rows = rows.where(~_closed(before, lateness))

        def users(wanted: Column) -> DataFrame:
            counts = _user_counts(dealt(rows.where(wanted), number, "bucket", "user_id"))
            return counts if still_open is None else _summed(counts.unionByName(still_open.where(wanted)))

        closed = _closed(seen, lateness)
        _bucket_metrics(users(closed)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        users(~closed).write.mode("overwrite").parquet(f"{checkpoint}/open/{batch_id}")
        spark.createDataFrame([tuple(seen)], latest).write.mode("overwrite").parquet(f"{checkpoint}/latest/{batch_id}")

    _run(_actions(spark, feed_path, messages_path).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return sinks.read_partitioned(spark, sink, HISTORY_SCHEMA)


def _days_after(days: list[dt.date]) -> list[dt.date]:
    return sorted({*days, *(d + dt.timedelta(days=1) for d in days)})


def stream_alerts(spark: SparkSession, feed_path: str, messages_path: str, history_table: str,
                  alerts_table: str, state: str, checkpoint: str, k: float = 3.0) -> DataFrame:
    """Keep the metric history and its alerts current from both log streams, late rows included.

    Each batch stores its counts per bucket and user. The buckets it touches are recomputed from all stored
    counts and merged into the history. As a bucket is part of the baselines of the next 225 minutes, the
    alerts of the touched days and of the days after them are scored anew and replaced.
    """
    parts, daily = f"{state}/bucket_users", "event_date"

    def update(batch: DataFrame, batch_id: int) -> None:
        number, n_days = batch.agg(F.count("*"), F.count_distinct(utc_date("time"))).first()
        # a task gets few days, as it writes a file for each, and a large day is shared by several tasks
        shares = 4 * number // (ROWS_PER_TASK * max(n_days, 1)) + 1
        rows = batch.select(floor_time("time").alias("bucket"), "user_id", "action", utc_date("time").alias(daily),
                            F.pmod(F.xxhash64("user_id"), F.lit(shares)).alias("_share"))
        counts = _user_counts(dealt(rows, number, daily, "_share"), daily, "_share").drop("_share")
        _parts_writer(parts)(counts, batch_id)
        stored = _read_parts(spark, parts, counts)
        new = stored.where(F.col("batch_id") == batch_id)
        days = [r[0] for r in new.select(daily).distinct().collect()]
        if not days:
            return
        touched = stored.where(F.col(daily).isin(days))
        fresh = _bucket_metrics(_summed(dealt(touched, touched.count(), "bucket", "user_id")
                                        .join(F.broadcast(new.select("bucket").distinct()), "bucket", "left_semi")))
        jobs.upsert_history(spark, history_table, fresh, f"{state}/merged/{batch_id}")
        scored = _days_after(days)
        before = sorted({*scored, *(d - dt.timedelta(days=1) for d in scored)})
        history = (spark.read.parquet(history_table).where(F.col("bucket_date").isin(before))
                   .select(*HISTORY_SCHEMA.fieldNames()))
        produced = stored.where(F.col(daily).isin(scored)).select("bucket").distinct()
        alerts = (monitoring.anomaly_history(history, monitoring.METRICS, k).join(produced, "bucket", "left_semi")
                  .withColumn(daily, utc_date("bucket")))
        # a row without a bucket for each day, so that a day whose alerts are gone is replaced as well
        marks = spark.createDataFrame([(d,) for d in scored], f"{daily} date")
        sinks.replace_partitions(alerts.unionByName(marks, allowMissingColumns=True), alerts_table, daily)

    _run(_actions(spark, feed_path, messages_path).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return sinks.read_partitioned(spark, alerts_table, ALERT_SCHEMA).where("bucket is not null")


def _read_parts(spark: SparkSession, parts: str, like: DataFrame) -> DataFrame:
    """Stored parts with the columns of ``like`` and batch_id; none if nothing has been stored yet."""
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in like.schema), T.StructField("batch_id", T.IntegerType())])
    return spark.read.schema(schema).parquet(parts) if path_exists(spark, parts) else spark.createDataFrame([], schema)


def _parts_writer(parts: str):
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch_id").parquet(parts))
    return write


def stream_daily_kpis(spark: SparkSession, feed_path: str, table: str, state: str, checkpoint: str) -> DataFrame:
    """Keep a per-day KPI table (likes, views, ctr, exact dau) current from the feed stream.

    Each batch stores (event_date, user_id) partial counts, then rewrites the KPI rows of the
    days it touched from every stored part of those days.
    """
    parts = f"{state}/user_days"
    store = _parts_writer(parts)

    def update(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(utc_date("time").alias("event_date"), "user_id")
                   .agg(count_action("like").alias("likes"), count_action("view").alias("views")))
        store(partial, batch_id)
        stored = _read_parts(spark, parts, partial)
        days = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("event_date").distinct().collect()]
        if not days:
            return
        rows = stored.where(F.col("event_date").isin(days))
        kpis = (rows.groupBy("event_date")
                .agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"),
                     F.count_distinct("user_id").alias("dau"))
                .select("event_date", "likes", "views", ratio("likes", "views").alias("ctr"), "dau"))
        sinks.replace_partitions(kpis, table, "event_date")

    _run(stream_feed(spark, feed_path).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return sinks.read_partitioned(spark, table, jobs.KPI_SCHEMA)


def stream_slices(spark: SparkSession, feed_path: str, messages_path: str, table: str, state: str,
                  checkpoint: str, settle_days: int = 7) -> DataFrame:
    """Keep the daily slice table current from both log streams, late rows included.

    Each batch stores compacted parts of both logs; then every day from the earliest day the
    batch touched to the latest stored day is recomputed (a late row can change the latest
    profile of later days) and those partitions of the slice table are replaced.

    The profile of the day before the recomputed range comes from a settled base: each user's
    latest profile as of a day ``settle_days`` before the newest data, kept in ``state`` and
    advanced by folding in the parts since its day. A batch then reads the base and the recent
    parts only. A row older than the base (later than ``settle_days``) makes that batch read all
    stored parts instead, which is slower but gives the same table.
    """
    feed = stream_feed(spark, feed_path).withColumn("_log", F.lit("feed"))
    msgs = stream_messages(spark, messages_path).withColumn("_log", F.lit("msg"))
    both = feed.unionByName(msgs, allowMissingColumns=True)
    paths = {name: f"{state}/{name}" for name in ("feed_tuples", "pairs", "sender_tuples")}
    base_path = f"{state}/profile_base"

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        f, m = batch.where(F.col("_log") == "feed"), batch.where(F.col("_log") == "msg")
        compact = {"feed_tuples": etl.compact_feed(f), "pairs": etl.compact_pairs(m), "sender_tuples": etl.compact_senders(m)}
        for name, rows in compact.items():
            _parts_writer(paths[name])(rows, batch_id)
        span = batch.agg(F.min(utc_date("time")).alias("lo"), F.max(utc_date("time")).alias("hi")).first()
        batch.unpersist()
        if span.lo is None:
            return
        stored = {k: _read_parts(spark, p, compact[k]).drop("batch_id") for k, p in paths.items()}
        parts = etl.profile_parts(stored["feed_tuples"], stored["sender_tuples"])
        base = base_day = None
        if path_exists(spark, f"{base_path}/_SUCCESS"):
            base = spark.read.parquet(base_path)
            base_day = base.select(F.max("as_of_day")).first()[0]
        fresh_base = base_day is not None and base_day < span.lo
        seed = None
        if fresh_base:
            recent = parts.where((F.col("event_date") > F.lit(base_day)) & (F.col("event_date") < F.lit(span.lo)))
            seed = etl.fold_profiles(recent, base)
        slices = etl.activity_slices(etl.label_demographics(etl.activity_from_parts(
            stored["feed_tuples"], stored["pairs"], stored["sender_tuples"], span.lo, None, seed)))
        sinks.replace_partitions(slices, table, "event_date")
        settled = span.hi - dt.timedelta(days=settle_days)
        if not fresh_base:
            day = settled if base_day is None else max(base_day, settled)
            new_base = etl.fold_profiles(parts.where(F.col("event_date") <= F.lit(day)))
        elif settled > base_day:
            day = settled
            new_base = etl.fold_profiles(parts.where((F.col("event_date") > F.lit(base_day))
                                                     & (F.col("event_date") <= F.lit(day))), base)
        else:
            return
        new_base.withColumn("as_of_day", F.lit(day)).checkpoint().write.mode("overwrite").parquet(base_path)

    _run(both.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))
    return sinks.read_partitioned(spark, table, SLICE_SCHEMA)
