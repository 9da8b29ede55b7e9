"""The shared folder where jobs keep their own tables, checkpoints and stream state.

It is the cluster's ``spark.checkpoint.dir`` (or the directory set with ``setCheckpointDir``).
Only a local session without one gets a fresh folder under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task groups by keys that hardly repeat.
ROWS_PER_TASK = 500_000


def shared_dir(spark: SparkSession) -> str:
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """The file system that holds a path (local, HDFS or object store), and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    files, p = _located(spark, path)
    return files.exists(p)


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file, which appears in one step and says that something is complete."""
    files, p = _located(spark, path)
    files.create(p, True).close()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    files, p = _located(spark, folder)
    return sorted(found.getPath().getName() for found in files.listStatus(p)) if files.exists(p) else []


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written once to the shared folder, for results that several later steps read."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def dealt(rows: DataFrame, number: int, *columns: str) -> DataFrame:
    """``number`` rows dealt over tasks by ``columns``, the more tasks the more rows.

    Grouping by keys that hardly repeat holds all rows of a task in memory. Dealt like this, a task has about the same
    number of them however large the table is, and they aren't grouped before they are sent either.
    """
    tasks = max(number // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *columns)
