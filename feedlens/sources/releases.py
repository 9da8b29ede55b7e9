"""Datasets that are published together: readers see all of a run's datasets new, or all of them as before.

Each publication writes its rows under a name of its own and then adds one empty marker per run date, which names it.
Readers follow the newest marker of each date. A publication that dies before its markers is never seen.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .workspace import create_marker, names_in

_PLACE = T.StructType([T.StructField("edition", T.StringType()), T.StructField("run_date", T.DateType())])


def release(datasets: dict[str, DataFrame], target: str, run_dates: list[dt.date], source: str = "") -> None:
    """Publishes the rows of ``run_dates`` in all datasets, each of which has a column run_date.

    An earlier release of a date is replaced, also where a dataset has no rows for it now. ``source`` (letters and digits)
    says what the rows were made from, see ``released``.
    """
    edition = f"{source}-{uuid.uuid4().hex[:12]}"
    for name, rows in datasets.items():
        rows.withColumn("edition", F.lit(edition)).write.mode("append").partitionBy("edition", "run_date").parquet(f"{target}/{name}")
    spark = next(iter(datasets.values())).sparkSession
    for run in run_dates:
        earlier = names_in(spark, f"{target}/released/{run}")
        create_marker(spark, f"{target}/released/{run}/{len(earlier):06}-{edition}")


def released(spark: SparkSession, target: str) -> dict[dt.date, tuple[str, str]]:
    """The run dates published so far, each with the source and the edition of its newest release."""
    newest = {dt.date.fromisoformat(run): names_in(spark, f"{target}/released/{run}")[-1] for run in names_in(spark, f"{target}/released")}
    return {run: (marker.split("-")[1], marker.split("-", 1)[1]) for run, marker in newest.items()}


def read_released(spark: SparkSession, target: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """The newest release of every run date, all datasets as of one moment; ``schemas`` leave out run_date."""
    current = spark.createDataFrame([(edition, run) for run, (_, edition) in released(spark, target).items()], _PLACE)
    return {name: spark.read.schema(T.StructType([*schema.fields, *_PLACE.fields])).parquet(f"{target}/{name}")
            .join(F.broadcast(current), _PLACE.fieldNames()).drop("edition") for name, schema in schemas.items()}
