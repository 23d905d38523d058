"""Tests for deduplication by key, in batch mode and across streaming restarts."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, lit

from playlake.operators.dedup import deduplicate
from playlake.plans.silver import Recipe, refine_table
from playlake.replays.silver import silver_dim_user
from playlake.sinks.bronze import land
from playlake.views.cleaning import dedup_any
from tests.comparison import assert_tables_equal, run_sql
from tests.support import assert_rows, at, append_and_read_stream, collect_rows

EVENTS_SCHEMA = "k int, ts timestamp, v string"
RUNS = [
    [
        (1, at("10:00"), "a"),
        (2, at("12:00"), "b"),
        (2, at("12:00"), "b"),
        (9, at("1970-01-01"), "epoch"),
    ],
    [
        (1, at("12:30"), "a2"),
        (2, at("12:00"), "b"),
        (3, at("09:00"), "late"),
        (4, at("11:00"), "on the cutoff"),
        (5, at("11:00:00.000001"), "just in time"),
    ],
    [
        (6, at("20:00"), "f"),
        (7, None, "timeless"),
        (7, at("08:00"), "late twin"),
        (3, at("12:00"), "second try"),
    ],
    [(2, at("20:30"), "b3"), (7, None, "timeless")],
]


def test_batch_dedup_keeps_latest_row_and_groups_null_keys(frame):
    df = frame(
        "k int, t int, _rank int",
        (1, 1, 9),
        (1, 2, 0),
        (1, 2, 1),
        (1, None, 9),
        (None, 1, 0),
        (None, 2, 0),
    )
    assert_rows(
        deduplicate(df, ["k"], "t", tie_break=["_rank"]), (1, 2, 1), (None, 2, 0)
    )


def test_dedup_requires_key_columns(frame):
    with pytest.raises(ValueError, match="key"):
        deduplicate(frame(EVENTS_SCHEMA), [])


@pytest.mark.parametrize("time_column", [None, "absent", "flag"])
def test_streaming_dedup_requires_valid_event_time_column(frame, lake, time_column):
    with pytest.raises(ValueError, match="event time"):
        deduplicate(
            append_and_read_stream(lake.silver("events"), frame("k int, flag boolean")),
            ["k"],
            time_column,
        )


@pytest.mark.parametrize(
    ("recipe", "expected"),
    [
        (
            Recipe(["k"], "ts"),
            ["a", "b", "just in time", "f", "timeless", "second try"],
        ),
        (
            Recipe(["k"], "ts").keeping_updates(),
            ["a", "b", "a2", "just in time", "f", "timeless", "second try", "b3"],
        ),
    ],
    ids=["first arrival", "updates"],
)
def test_dedup_state_and_watermark_persist_across_restarts(
    spark, frame, lake, recipe, expected
):
    for rows in RUNS:
        land(frame(EVENTS_SCHEMA, *rows).coalesce(1), lake, "events")
        refine_table(spark, lake, "events", recipe)
    assert refine_table(spark, lake, "events", recipe).rows_read == 0
    assert_rows(
        spark.table(lake.silver("events").name).select("v"),
        *((value,) for value in expected),
    )


def test_late_rows_are_reported_and_dropped_only_with_watermark(spark, frame, lake):
    no_watermark_lake = replace(lake, generation="patient")
    for rows in RUNS[:2]:
        land(frame(EVENTS_SCHEMA, *rows), lake, "events")
        with_watermark = refine_table(spark, lake, "events", Recipe(["k"], "ts"))
        without_watermark = refine_table(
            spark, no_watermark_lake, "events", Recipe(["k"], "ts", lateness=None)
        )
    assert (
        with_watermark.rows_read,
        with_watermark.rows_written,
        with_watermark.late_rows,
    ) == (5, 1, 2)
    assert (
        without_watermark.rows_read,
        without_watermark.rows_written,
        without_watermark.late_rows,
    ) == (5, 3, 0)


def test_skips_map_in_arrow_without_hot_keys(spark, lake):
    land(
        spark.range(60_000).select(col("id").alias("k"), lit(at("10:00")).alias("ts")),
        lake,
        "events",
    )
    with mock.patch.object(
        type(spark.range(0)), "mapInArrow", side_effect=AssertionError
    ):
        assert (
            refine_table(spark, lake, "events", Recipe(["k"], "ts")).rows_written
            == 60_000
        )


@pytest.mark.parametrize("key", ["1", "named_struct('a', array(1))"])
def test_hot_key_duplicates_are_reduced_before_shuffle(spark, lake, key):
    late_timestamp = lit(at("1960-01-01")).alias("ts")
    land(
        spark.range(60_000, numPartitions=2).select(
            expr(key).alias("k"), late_timestamp
        ),
        lake,
        "events",
    )
    metrics = refine_table(spark, lake, "events", Recipe(["k"], "ts"))
    # The stateful operator counts late rows, so `late_rows` is the number of rows that were shuffled.
    assert metrics.rows_read == 60_000
    assert 0 < metrics.late_rows <= 10


def test_unordered_dedup_keeps_one_source_row_per_key(spark, data_dir):
    deduplicated_rows = collect_rows(dedup_any(spark, data_dir))
    source_rows = set(
        collect_rows(spark.read.parquet(f"{data_dir}/playlist_tracks.parquet"))
    )
    assert set(deduplicated_rows) <= source_rows
    assert sorted(row[:2] for row in deduplicated_rows) == sorted(
        {row[:2] for row in source_rows}
    )


def test_silver_keeps_one_source_row_per_user_from_first_on_time_load(spark, data_dir):
    actual = silver_dim_user(spark, data_dir).toArrow()
    expected_sql = """
        SELECT * REPLACE (upper(replace(user_name, 'ß', 'SS')) AS user_name) FROM dim_user arrived
        WHERE updated_at IS NULL OR updated_at > greatest(to_timestamp(0), (
            SELECT date_trunc('millisecond', max(updated_at)) - INTERVAL 1 HOUR
            FROM dim_user WHERE load_no < arrived.load_no))
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY load_no, change_id NOT IN (SELECT change_id FROM silver)) = 1
    """
    assert_tables_equal(actual, run_sql(expected_sql, data_dir, silver=actual))
