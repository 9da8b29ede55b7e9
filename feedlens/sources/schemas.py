"""Declared schemas of the event logs and of the tables the jobs write."""

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
])

MEASURES = ["likes", "views", "messages_sent", "messages_received", "users_sent", "users_received"]

SLICE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("submetric", T.StringType()),
    ]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)

HISTORY_SCHEMA = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("msg_users", T.LongType()),
    T.StructField("feed_only_users", T.LongType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("direction", T.StringType()),
    T.StructField("deviation_pct", T.DoubleType()),
])

# Alternative spellings of columns met in older exports of the logs.
MESSAGE_ALIASES = {"receiver_id": ["reciever_id"]}

# Columns that can be null in any row; all others of the stored tables always have values.
MAY_BE_NULL = {"city", "os", "ctr"}
