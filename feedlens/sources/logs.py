"""Readers for the feed and message logs and the tables the jobs keep.

Every reader applies a declared schema. A stored column that is missing, or whose type cannot
be widened losslessly to the declared one, raises ``SchemaMismatch`` before any data is read; so
does a part file that lacks a column which always has values. For columns that may be null, and for
files that reach a stream later, the job that reads such a file fails instead.
Values are never changed: rows, repeats and nulls pass through as stored.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import FEED_SCHEMA, HISTORY_SCHEMA, MAY_BE_NULL, MESSAGE_ALIASES, MESSAGE_SCHEMA, SLICE_SCHEMA


class SchemaMismatch(ValueError):
    """A stored table does not carry a declared column with a compatible type."""


_WIDENS_TO = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType,),
    T.DateType: (T.DateType,),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    return isinstance(stored, _WIDENS_TO.get(type(declared), (type(declared),)))


def conform(df: DataFrame, schema: T.StructType, aliases: dict | None = None) -> DataFrame:
    """Select the declared columns of ``df`` under their declared types.

    ``aliases`` maps a declared name to other names it may be stored under.
    """
    aliases = aliases or {}
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        names = [field.name] + aliases.get(field.name, [])
        found = next((n for n in names if n in stored), None)
        if found is None:
            raise SchemaMismatch(f"missing column {field.name!r}; stored columns: {sorted(stored)}")
        if not _compatible(stored[found], field.dataType):
            raise SchemaMismatch(
                f"column {found!r} is stored as {stored[found].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        col = F.col(f"`{found}`")
        if stored[found] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


#: What a column is read as in a part file that lacks it, by stored type. No table holds these values.
_ABSENT = {
    "string": "'<no such column>'", "timestamp": "TIMESTAMP'0001-01-01 00:00:00'", "date": "DATE'0001-01-01'",
    "bigint": "-9223372036854775808L", "int": "-2147483648", "smallint": "-32768S", "tinyint": "-128Y",
    "double": "-1.7976931348623157E308D", "float": "-3.4E38F",
}


def _marking_absent(stored: T.StructType, names: set[str]) -> T.StructType:
    """The stored schema, under which files without one of the columns ``names`` read as its absent value."""
    return T.StructType([
        T.StructField(f.name, f.dataType, f.nullable, {k: _ABSENT[f.dataType.simpleString()] for k in ("EXISTS_DEFAULT", "CURRENT_DEFAULT")})
        if f.name in names and f.dataType.simpleString() in _ABSENT else f for f in stored.fields])


def _is_absent(field: T.StructField) -> Column:
    return F.col(f"`{field.name}`") == F.expr(_ABSENT[field.dataType.simpleString()])


def _failing_if_absent(df: DataFrame, names: set[str]) -> DataFrame:
    """``df``, whose columns ``names`` were read with marks, such that reading a mark fails."""
    fields = [f for f in df.schema.fields if f.name in names and f.dataType.simpleString() in _ABSENT]
    return df.withColumns({f.name: F.when(_is_absent(f), F.raise_error(F.lit(f"a file lacks the column {f.name}")))
                           .otherwise(F.col(f"`{f.name}`")) for f in fields})


def _read_parts(spark: SparkSession, path: str, schema: T.StructType, aliases: dict | None) -> DataFrame:
    """A table of several parquet files, each of which must have the declared columns.

    Columns that always have values are checked at once: a file that has them is skipped by the null counts of its
    footer, so the executors read footers only. The others are checked as they are read.
    """
    stored = spark.read.parquet(path).schema
    conform(spark.createDataFrame([], stored), schema, aliases)
    declared = {*schema.fieldNames(), *(name for names in (aliases or {}).values() for name in names)}
    full = declared & {*stored.fieldNames()} - MAY_BE_NULL
    marked = spark.read.schema(_marking_absent(stored, full)).parquet(path)
    absent = {f.name: _is_absent(f) for f in stored.fields if f.name in full and f.dataType.simpleString() in _ABSENT}
    try:
        found = (marked.where(reduce(Column.__or__, (F.col(f"`{name}`").isNull() | is_absent for name, is_absent in absent.items())))
                 .where(reduce(Column.__or__, (F.coalesce(is_absent, F.lit(False)) for is_absent in absent.values())))
                 .select(F.col("_metadata.file_path").alias("path"),
                         F.array_compact(F.array(*(F.when(is_absent, name) for name, is_absent in absent.items()))).alias("names")).first())
    except (PySparkException, Py4JJavaError) as error:
        raise SchemaMismatch(f"a file of {path} has other column types: {error}") from error
    if found:
        raise SchemaMismatch(f"missing column {found.names[0]!r} in {found.path}")
    optional = declared & MAY_BE_NULL
    return conform(_failing_if_absent(spark.read.schema(_marking_absent(stored, optional)).parquet(path), optional), schema, aliases)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               aliases: dict | None = None) -> DataFrame:
    """Read a stored table and conform it to ``schema``.

    Self-describing formats (parquet, orc) are checked against the stored schema. Text formats
    (csv, json) are read with the declared schema directly, never inferred.
    """
    if fmt in ("parquet", "orc"):
        table = spark.read.format(fmt).load(path)
        if fmt == "parquet" and len(table.inputFiles()) > 1:
            return _read_parts(spark, path, schema, aliases)
        return conform(table, schema, aliases)
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    return reader.load(path)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The feed log: one row per view or like of a post."""
    return read_table(spark, path, FEED_SCHEMA, fmt)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The message log: one row per message, ``user_id`` sends and ``receiver_id`` receives."""
    return read_table(spark, path, MESSAGE_SCHEMA, fmt, MESSAGE_ALIASES)


def read_slices(spark: SparkSession, path: str) -> DataFrame:
    """The daily slice table (long format, one row per day, dimension and value)."""
    return read_table(spark, path, SLICE_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The 15-minute metric history."""
    return read_table(spark, path, HISTORY_SCHEMA)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 aliases: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a parquet table as a stream of newly arriving files, under the declared schema.

    The stored schema is checked once up front, and the stream fails at a later file that lacks a column. A path
    naming a single file is watched through its folder with a file-name filter.
    """
    stored = spark.read.parquet(path).schema
    probe = spark.createDataFrame([], stored)
    conform(probe, schema, aliases)
    names = {*stored.fieldNames()}
    reader = spark.readStream.schema(_marking_absent(stored, names))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(path)
    return conform(_failing_if_absent(df, names), schema, aliases)


def stream_feed(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table(spark, path, FEED_SCHEMA, **kw)


def stream_messages(spark: SparkSession, path: str, **kw) -> DataFrame:
    return stream_table(spark, path, MESSAGE_SCHEMA, MESSAGE_ALIASES, **kw)
