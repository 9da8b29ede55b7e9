"""The table of profile periods is the same however the log rows are divided and delayed."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedlens.operators import etl, profiles
from feedlens.plans import jobs
from feedlens.sources import logs
from feedlens.streaming import profiles as S

from .helpers import UTC, empty_feed, empty_messages, feed_rows, message_rows


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def shown(spark, rows):
    """Sightings of user 1 from (minute, os), made up for the test."""
    return feed_rows(spark, [(1, 1, "view", f"2025-03-03 {m // 60:02}:{m % 60:02}:00", 0, 20, None, os, "ads", 0) for m, os in rows])


def periods_of(df):
    return [(r.os, r.valid_from.astimezone(UTC).strftime("%H:%M")) for r in df.orderBy("valid_from").collect()]


@pytest.mark.parametrize("first, second, expected", [
    # a late row splits a period, whose attributes come back with its next sighting
    ([(1, "iOS"), (5, "iOS"), (7, "iOS"), (90, "iOS")], [(6, "Android")], [("iOS", "00:01"), ("Android", "00:06"), ("iOS", "00:07")]),
    # the same, with more late rows around the returning one
    ([(1, "iOS"), (7, "iOS"), (90, "iOS")], [(6, "Android"), (8, "Android")],
     [("iOS", "00:01"), ("Android", "00:06"), ("iOS", "00:07"), ("Android", "00:08"), ("iOS", "01:30")]),
    # an earlier first sighting, with and without a change
    ([(5, "iOS")], [(1, "iOS")], [("iOS", "00:01")]),
    ([(5, "iOS")], [(1, None)], [(None, "00:01"), ("iOS", "00:05")]),
    # at one time the smaller value counts, whichever came first
    ([(5, "iOS"), (6, "iOS")], [(5, "Android")], [("Android", "00:05"), ("iOS", "00:06")]),
    ([(5, "Android"), (6, "iOS")], [(5, "iOS")], [("Android", "00:05"), ("iOS", "00:06")]),
    # repeated rows change nothing
    ([(5, "iOS"), (70, "Android")], [(5, "iOS"), (70, "Android")], [("iOS", "00:05"), ("Android", "01:10")]),
])
def test_late_rows_correct_earlier_periods(spark, first, second, expected):
    none = empty_messages(spark)
    old, new = profiles.sightings(shown(spark, first), none), profiles.sightings(shown(spark, second), none)
    updated = profiles.updated_periods(profiles.profile_periods(old), new, lambda: old.union(new))
    assert periods_of(updated) == expected
    assert same(updated, profiles.profile_periods(old.union(new)))


def test_log_is_not_read_again_for_newer_rows(spark):
    none = empty_messages(spark)
    old = profiles.sightings(shown(spark, [(1, "iOS"), (5, "iOS")]), none)
    new = profiles.sightings(shown(spark, [(3, "iOS"), (6, "Android")]), none)
    updated = profiles.updated_periods(profiles.profile_periods(old), new, lambda: pytest.fail("the log was read"))
    assert periods_of(updated) == [("iOS", "00:01"), ("Android", "00:06")]


def test_receivers_and_empty_logs_show_nothing(spark):
    sent = message_rows(spark, [(1, 2, "2025-03-03 10:00:00", 0, 20, None, "iOS", "ads")])
    assert [r.user_id for r in profiles.profile_periods(profiles.sightings(empty_feed(spark), sent)).collect()] == [1]
    assert profiles.profile_periods(profiles.sightings(empty_feed(spark), empty_messages(spark))).count() == 0


@pytest.fixture(scope="module")
def arrived_in_portions(spark, sf0001, tmp_path_factory):
    """Both logs, delivered in three portions without regard to time, and the table kept from them."""
    folder = str(tmp_path_factory.mktemp("portions"))
    feed = logs.read_feed(spark, f"{sf0001}/feed_actions.parquet")
    messages = logs.read_messages(spark, f"{sf0001}/message_actions.parquet")
    for portion in range(3):
        for name, log in (("feed", feed), ("messages", messages)):
            log.where(F.pmod(F.xxhash64("user_id", "time", "os"), F.lit(3)) == portion).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
        kept = S.keep_profile_periods(spark, f"{folder}/feed", f"{folder}/messages", f"{folder}/periods", f"{folder}/checkpoint")
    return folder, feed, messages, kept


def test_portions_give_the_table_of_one_full_read(arrived_in_portions):
    _, feed, messages, kept = arrived_in_portions
    assert same(kept, profiles.profile_periods(profiles.sightings(feed, messages)))


def test_a_run_without_new_files_and_a_repeated_batch_change_nothing(spark, arrived_in_portions):
    folder, _, _, kept = arrived_in_portions
    before = kept.collect()
    again = S.keep_profile_periods(spark, f"{folder}/feed", f"{folder}/messages", f"{folder}/periods", f"{folder}/checkpoint")
    assert sorted(again.collect(), key=str) == sorted(before, key=str)
    # without its commit the last batch is run once more, as after a stop between writing and committing
    for name in ("2", ".2.crc"):
        Path(folder, "checkpoint", "commits", name).unlink(missing_ok=True)
    repeated = S.keep_profile_periods(spark, f"{folder}/feed", f"{folder}/messages", f"{folder}/periods", f"{folder}/checkpoint")
    assert sorted(repeated.collect(), key=str) == sorted(before, key=str)


def test_daily_slices_from_periods_equal_a_full_read(spark, arrived_in_portions, tmp_path):
    folder, feed, messages, _ = arrived_in_portions
    kept = S.read_profile_periods(spark, f"{folder}/periods")
    for day in ("2025-03-03", "2025-03-20", "2025-04-06"):
        assert same(etl.user_daily_activity(feed, messages, day, kept), etl.user_daily_activity(feed, messages, day))
    assert same(jobs.daily_slices_job(spark, feed, messages, str(tmp_path / "kept"), "2025-04-06", kept),
                jobs.daily_slices_job(spark, feed, messages, str(tmp_path / "full"), "2025-04-06"))
