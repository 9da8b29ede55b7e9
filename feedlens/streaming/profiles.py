"""Keeps the table of profile periods current from newly arrived log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import profiles
from ..sources.logs import read_feed, read_messages, stream_feed, stream_messages
from ..sources.workspace import create_marker, names_in


def _copy(table: str, batch_id: int) -> str:
    return f"{table}/copy{batch_id % 2}"


def read_profile_periods(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete periods (``PERIOD_SCHEMA``) of a table kept by ``keep_profile_periods``; none at first."""
    return _periods_before(spark, table, None)


def _periods_before(spark: SparkSession, table: str, batch_id: int | None) -> DataFrame:
    done = [int(name) for name in names_in(spark, f"{table}/done") if batch_id is None or int(name) < batch_id]
    if not done:
        return spark.createDataFrame([], profiles.PERIOD_SCHEMA)
    return spark.read.schema(profiles.PERIOD_SCHEMA).parquet(_copy(table, max(done)))


def keep_profile_periods(spark: SparkSession, feed_path: str, messages_path: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Takes in the log files that arrived since the last run and returns the periods up to now.

    The table has two copies. A batch reads the one that its predecessor wrote and replaces the other, then marks itself
    done. So readers see whole batches, and a batch that is repeated after a stop starts from the same rows again.
    Log files must stay readable for as long as late rows can contradict what they say.
    """
    arriving = profiles.sightings(stream_feed(spark, feed_path, max_files_per_trigger=max_files_per_trigger),
                                  stream_messages(spark, messages_path, max_files_per_trigger=max_files_per_trigger))

    def logged() -> DataFrame:
        return profiles.sightings(read_feed(spark, feed_path), read_messages(spark, messages_path))

    def update(batch: DataFrame, batch_id: int) -> None:
        # the first batch can be the whole history, and there is nothing yet that it could contradict
        periods = (profiles.updated_periods(_periods_before(spark, table, batch_id), batch, logged) if batch_id
                   else profiles.profile_periods(batch))
        periods.write.mode("overwrite").parquet(_copy(table, batch_id))
        create_marker(spark, f"{table}/done/{batch_id}")

    (arriving.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return read_profile_periods(spark, table)
