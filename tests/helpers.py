"""Small hand-built logs for unit tests. All rows are made up for the tests."""

import datetime as dt

from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed_rows(spark, rows):
    """rows: (user_id, post_id, action, time text, gender, age, city, os, source, exp_group)."""
    return spark.createDataFrame([(u, p, a, ts(t), g, age, c, o, s, e) for u, p, a, t, g, age, c, o, s, e in rows],
                                 FEED_SCHEMA)


def message_rows(spark, rows):
    """rows: (sender, receiver, time text, gender, age, city, os, source)."""
    return spark.createDataFrame([(u, r, ts(t), g, age, c, o, s) for u, r, t, g, age, c, o, s in rows],
                                 MESSAGE_SCHEMA)


def empty_feed(spark):
    return spark.createDataFrame([], FEED_SCHEMA)


def empty_messages(spark):
    return spark.createDataFrame([], MESSAGE_SCHEMA)


def units(spark, arms):
    """Experiment units from {arm: [(likes, views), ...]}, user ids numbered from 1."""
    rows, uid = [], 1
    for arm, users in arms.items():
        for likes, views in users:
            rows.append((arm, uid, likes, views, likes / views if views else None))
            uid += 1
    return spark.createDataFrame(rows, "exp_group int, user_id bigint, likes bigint, views bigint, ctr double")
