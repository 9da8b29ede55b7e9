"""Declared schemas: missing or incompatible columns fail, the old receiver spelling is read."""

import pytest

from feedlens.sources import logs

from .helpers import ts


def test_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([(1, ts("2025-04-06 00:00:00"))], "user_id bigint, time timestamp") \
        .write.parquet(str(tmp_path / "f"))
    with pytest.raises(logs.SchemaMismatch):
        logs.read_feed(spark, str(tmp_path / "f"))


def test_incompatible_type_fails(spark, tmp_path):
    df = spark.createDataFrame([("x", 1, ts("2025-04-06 00:00:00"), 0, 20, None, None, "ads")],
                               "user_id string, receiver_id bigint, time timestamp, gender int, age int, city string, "
                               "os string, source string")
    df.write.parquet(str(tmp_path / "m"))
    with pytest.raises(logs.SchemaMismatch):
        logs.read_messages(spark, str(tmp_path / "m"))


FEED = [(1, 2, "view", ts("2025-04-06 00:00:00"), 0, 20, None, None, "ads", 1)] * 3


def write_part(spark, path, change=lambda rows: rows):
    change(spark.createDataFrame(FEED, logs.FEED_SCHEMA)).coalesce(1).write.mode("append").parquet(path)


def test_part_files_with_null_values_are_read(spark, tmp_path):
    for _ in range(2):
        write_part(spark, str(tmp_path / "f"))
    got = logs.read_feed(spark, str(tmp_path / "f"))
    assert got.schema == logs.FEED_SCHEMA and not any(f.metadata for f in got.schema.fields)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in spark.createDataFrame(FEED, logs.FEED_SCHEMA).collect()] * 2


@pytest.mark.parametrize("column", ["post_id", "time", "action"])
@pytest.mark.parametrize("first", [True, False])
def test_a_part_file_without_a_column_fails(spark, tmp_path, column, first):
    for incomplete in (first, not first, False):
        write_part(spark, str(tmp_path / "f"), lambda rows: rows.drop(column) if incomplete else rows)
    with pytest.raises(logs.SchemaMismatch, match=column):
        logs.read_feed(spark, str(tmp_path / "f"))


def test_a_part_file_without_a_nullable_column_fails_when_read(spark, tmp_path):
    for dropped in ("none", "os"):
        write_part(spark, str(tmp_path / "f"), lambda rows: rows.drop(dropped))
    with pytest.raises(Exception, match="os"):
        logs.read_feed(spark, str(tmp_path / "f")).collect()


def test_a_part_file_with_another_type_fails(spark, tmp_path):
    for kind in ("int", "string"):
        write_part(spark, str(tmp_path / "f"), lambda rows: rows.withColumn("age", rows.age.cast(kind)))
    with pytest.raises(logs.SchemaMismatch):
        logs.read_feed(spark, str(tmp_path / "f"))


def test_a_stream_fails_at_a_file_without_a_column(spark, tmp_path):
    path = str(tmp_path / "f")
    write_part(spark, path)

    def run():
        query = (logs.stream_feed(spark, path).writeStream.format("parquet").option("path", str(tmp_path / "out"))
                 .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
        query.awaitTermination()

    run()
    write_part(spark, path, lambda rows: rows.drop("post_id"))
    with pytest.raises(Exception, match="post_id"):
        run()
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(FEED)


def test_receiver_spelling_and_widening(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, ts("2025-04-06 00:00:00"), 0, 20, None, None, "ads")],
                               "user_id int, reciever_id bigint, time timestamp, gender int, age int, city string, "
                               "os string, source string")
    df.write.parquet(str(tmp_path / "m"))
    got = logs.read_messages(spark, str(tmp_path / "m"))
    assert got.schema == logs.MESSAGE_SCHEMA
    assert got.first().receiver_id == 2


def test_reads_every_row_unchanged(spark, sf0001):
    import pyarrow.parquet as pq
    path = f"{sf0001}/feed_actions.parquet"
    assert logs.read_feed(spark, path).count() == pq.ParquetFile(path).metadata.num_rows
