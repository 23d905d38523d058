"""Tests for incremental runs and failure recovery of the streaming jobs that consume plays."""

import pytest
from pyspark.sql.functions import lit

from playlake import files
from playlake.operators.expectations import QualityReport
from playlake.sinks import catalog
from playlake.sinks.batch_table import SMALL_TABLE_BYTES_SETTING, BatchTable
from playlake.streaming import star
from playlake.streaming.hourly import append_closed_hours
from playlake.streaming.late_rows import capture_late_rows
from playlake.streaming.runner import append_to_table, for_each_batch
from playlake.streaming.staging import stage
from playlake.streaming.star import append_enriched_plays, refresh_wide_plays
from playlake.streaming.track_totals import update_track_totals
from tests.support import (
    assert_rows,
    at,
    append_and_read_stream,
    get_physical_plan,
    stopped_at,
)

PLAYS_SCHEMA = (
    "stream_id long, user_id long, track_id long, listen_duration int, device_type string,"
    " stream_timestamp timestamp, load_no int"
)
USERS_SCHEMA = "user_id long, user_name string, tier string, country string, updated_at timestamp, change_id long"
TRACKS_SCHEMA = "track_id long, track_name string, artist_id long, updated_at timestamp, load_no int"


def play(stream_id, time="10:00", user=1, track=1, seconds=100, load_no=1) -> tuple:
    return stream_id, user, track, seconds, "tv", time and at(time), load_no


@pytest.fixture
def plays(frame, lake):
    """Return a function that appends rows to the silver plays table and reads it as a stream."""
    return lambda *rows: append_and_read_stream(
        lake.silver("plays"), frame(PLAYS_SCHEMA, *rows).coalesce(1)
    )


@pytest.fixture
def table(lake):
    return lake.gold("result")


def test_staging_counts_violations_per_rule_and_treats_null_as_failure(
    spark, plays, table
):
    stream = plays(
        play(1),
        play(2, user=None),
        play(3, seconds=None),
        play(4, user=None, seconds=0),
    )
    rules = {"has_user": "user_id IS NOT NULL", "heard": "listen_duration > 0"}
    assert stage(stream, rules, table) == QualityReport(
        4, 3, {"has_user": 2, "heard": 2}
    )
    assert stage(stream, rules, table) == QualityReport(
        0, 0, {"has_user": 0, "heard": 0}
    )
    assert_rows(spark.table(table.name), play(1))


def test_hourly_window_is_appended_after_watermark_passes(spark, plays, table):
    append_closed_hours(plays(play(1, "10:10"), play(2, "11:59"), play(3, None)), table)
    assert_rows(spark.table(table.name))
    append_closed_hours(plays(play(4, "10:20"), play(5, "12:00")), table)
    assert_rows(spark.table(table.name), (at("10:00"), "TV", 2, 200))
    append_closed_hours(plays(play(6, "10:59"), play(7, "13:00")), table)
    assert_rows(
        spark.table(table.name),
        (at("10:00"), "TV", 2, 200),
        (at("11:00"), "TV", 1, 100),
    )


def test_late_row_capture_is_idempotent_on_batch_replay(spark, plays, table):
    assert (
        capture_late_rows(
            plays(play(1, "12:00:00.000999"), play(2, "01:00")),
            "stream_timestamp",
            table,
        )
        == 0
    )
    stream = plays(
        play(3, "11:00"), play(4, "11:00:00.000001"), play(5, None), play(6, "23:00")
    )
    with stopped_at(BatchTable, "append", finished=True):
        capture_late_rows(stream, "stream_timestamp", table)
    assert capture_late_rows(stream, "stream_timestamp", table) == 1
    assert_rows(spark.table(table.name), (*play(3, "11:00"), at("11:00")))


@pytest.mark.parametrize("finished", [False, True], ids=["before", "after"])
@pytest.mark.parametrize(
    "step", [(files.JobState, "write"), (catalog, "publish")], ids=["plays", "totals"]
)
def test_corrections_update_totals_exactly_once_on_batch_replay(
    spark, plays, table, step, finished
):
    update_track_totals(
        plays(play(1, track=1), play(2, track=2), play(3, track=3)), table
    )
    stream = plays(
        play(1, track=2, seconds=5, load_no=2),
        play(2, "09:00", 1, 9, load_no=2),
        play(3, "11:00", 1, None),
    )
    with stopped_at(*step, finished):
        update_track_totals(stream, table)
    update_track_totals(stream, table)
    assert_rows(spark.table(table.name), (2, 2, 105))
    assert_rows(
        BatchTable.stored_at(spark, table.companion("counted"))
        .newest_rows()
        .select("stream_id"),
        (1,),
        (3,),
    )


def test_enriched_plays_keep_dimension_values_as_of_processing_time(
    spark, frame, plays, table
):
    def make_users(tier: str):
        return frame(USERS_SCHEMA, (1, "Ann", tier, "de", at("09:00"), 1))

    append_enriched_plays(
        plays(play(1), play(1)), make_users("free"), frame(TRACKS_SCHEMA), table
    )
    stream = plays(play(2, load_no=2))
    with stopped_at(BatchTable, "append", finished=True):
        append_enriched_plays(stream, make_users("plus"), frame(TRACKS_SCHEMA), table)
    append_enriched_plays(stream, make_users("plus"), frame(TRACKS_SCHEMA), table)
    assert_rows(
        spark.table(table.name).select("stream_id", "tier"), (1, "free"), (2, "plus")
    )


def test_dimension_update_rewrites_only_affected_plays_and_ignores_unused_columns(
    spark, frame, lake, plays, table
):
    stream = plays(*(play(i, user=i) for i in range(4)))
    users = append_and_read_stream(
        lake.silver("users"), frame(USERS_SCHEMA, (0, "Ann", "free", "de", None, 1))
    )
    tracks = append_and_read_stream(
        lake.silver("tracks"), frame(TRACKS_SCHEMA, (1, "Song", 1, at("09:00"), 1))
    )
    refresh_wide_plays(stream, users, tracks, table)
    append_and_read_stream(
        lake.silver("users"),
        frame(USERS_SCHEMA, (3, "Bo", "plus", "de", at("09:00"), 2)),
    )
    with stopped_at(BatchTable, "append", finished=True):
        refresh_wide_plays(stream, users, tracks, table)
    refresh_wide_plays(stream, users, tracks, table)
    batch_table = BatchTable.stored_at(spark, table)
    assert_rows(batch_table.newest_rows().select("stream_id"), (3,))

    append_and_read_stream(
        lake.silver("users"),
        frame(USERS_SCHEMA, (3, "Bo", "plus", "fr", at("09:30"), 3)),
    )
    refresh_wide_plays(stream, users, tracks, table)
    assert_rows(batch_table.newest_rows())
    wide_df = spark.table(table.name).select("stream_id", "user_name", "is_resolved")
    assert_rows(
        wide_df, (0, "Ann", True), (1, None, False), (2, None, False), (3, "Bo", True)
    )


@pytest.mark.parametrize(
    "all_pass", [False, True], ids=["sharp filters", "overfull filters"]
)
def test_wide_table_is_read_without_shuffle_after_large_batch(
    spark, frame, lake, plays, table, monkeypatch, all_pass
):
    spark.conf.set(SMALL_TABLE_BYTES_SETTING, "0")
    if all_pass:
        monkeypatch.setattr(star, "might_match", lambda *_: lit(True))
    stream = plays(
        *(play(i, user=i, track=i) for i in range(5)), play(5, user=None, track=None)
    )
    users = append_and_read_stream(
        lake.silver("users"), frame(USERS_SCHEMA, (0, "Ann", "free", "de", None, 1))
    )
    tracks = append_and_read_stream(
        lake.silver("tracks"), frame(TRACKS_SCHEMA, (0, "Song", 1, at("09:00"), 1))
    )
    refresh_wide_plays(stream, users, tracks, table)
    pre_rewrite_df = spark.table(table.name).groupBy("is_resolved").count()

    plays(
        play(3, user=0, track=0, load_no=2),
        play(4, "09:00", user=0, load_no=2),
        play(6, track=2, load_no=2),
    )
    append_and_read_stream(
        lake.silver("users"),
        frame(USERS_SCHEMA, (1, "Bo", "plus", "de", at("09:00"), 2)),
    )
    append_and_read_stream(
        lake.silver("tracks"), frame(TRACKS_SCHEMA, (2, "Tune", 1, at("09:00"), 2))
    )
    with stopped_at(BatchTable, "rewrite", finished=all_pass):
        refresh_wide_plays(stream, users, tracks, table)
    refresh_wide_plays(stream, users, tracks, table)

    wide_df = spark.table(table.name).select("stream_id", "user_name", "track_name")
    upserted_rows = [
        (1, "Bo", None),
        (2, None, "Tune"),
        (3, "Ann", "Song"),
        (6, "Bo", "Tune"),
    ]
    assert_rows(
        wide_df, (0, "Ann", "Song"), (4, None, None), (5, None, None), *upserted_rows
    )
    assert "Exchange" not in get_physical_plan(wide_df)
    assert_rows(pre_rewrite_df, (True, 1), (False, 5))


def test_micro_batches_use_adaptive_query_execution(plays, table):
    (plan,) = for_each_batch(
        plays(play(1)),
        table.checkpoint,
        lambda batch, _: get_physical_plan(batch.distinct()),
    )
    assert "AdaptiveSparkPlan" in plan


def test_query_uses_isolated_config_and_rocksdb_state_store(spark, plays, table):
    original_conf = spark.conf.getAll
    (progress,) = append_to_table(
        plays(play(1)).distinct(), table, {"spark.sql.shuffle.partitions": "3"}
    )
    (state_operator,) = progress.stateOperators
    assert state_operator.numShufflePartitions == 3
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
