"""Writers for the tables the jobs maintain.

All tables are folders of parquet files partitioned by a date or time column. A job replaces
whole partitions: rerunning it for the same partition gives the same table, and partitions it
does not write stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .workspace import path_exists


def _partition_value(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S").replace(":", "%3A")
    return str(value)


def replace_partitions(df: DataFrame, target: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing exactly the partitions present in it."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column)
       .parquet(target))


def replace_partition(df: DataFrame, target: str, column: str, value) -> None:
    """Replace the single partition ``column = value`` with the rows of ``df`` (possibly none).

    Unlike ``replace_partitions`` this also clears the partition when ``df`` is empty.
    """
    rows = df.where(F.col(column) == F.lit(value)).drop(column)
    rows.write.mode("overwrite").parquet(f"{target}/{column}={_partition_value(value)}")


def read_partitioned(spark, target: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table written by this module under its declared schema and column order.

    A table that nothing has been written to yet has no rows."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def write_daily(df: DataFrame, target: str, day, column: str = "event_date") -> None:
    """Write one day of slices, replacing every earlier row of that day only, also when it has no rows now."""
    replace_partition(df, target, column, day)


def export_csv(df: DataFrame, path: str, order_by: str | None = "event_date") -> None:
    """Write a small report as CSV with a header line, dates as yyyy-MM-dd and nulls empty.

    The report is sorted and written as one file; use it for bounded report tables only.
    """
    out = df.orderBy(order_by) if order_by else df
    (out.coalesce(1).write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path))


def read_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").csv(path))


def publish(datasets: dict[str, DataFrame], target: str, run_date, column: str = "run_date") -> None:
    """Publish report datasets under ``target/<name>``, tagged with ``run_date``.

    Each dataset's partition for that run date is replaced, so a rerun leaves one copy and an
    empty dataset clears an earlier run of the same date.
    """
    for name, df in datasets.items():
        tagged = df.withColumn(column, F.lit(run_date))
        replace_partition(tagged, f"{target}/{name}", column, run_date)
