"""Tests that sliced windows match standard windows without sending all rows of a skewed key to one task."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    lag,
    last,
    lead,
    row_number,
    timestamp_seconds,
    unix_seconds,
)

from playlake.operators.timeline import MIN_SLICE_ROWS_SETTING, SLICE_COLUMN, Timeline
from tests.support import assert_rows, collect_rows

NUM_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a third with a null key. `v` is sparse, so all null in many slices."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "10")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS k",
        "nullif(pmod(hash(id), 40), 0) AS t",
        "CASE WHEN id % 701 = 0 THEN id END AS v",
    )


def test_skewed_keys_are_split_into_balanced_slices(rows):
    slice_sizes_df = (
        Timeline.fit(rows, ["k"], ["t", "id"])
        .place(rows)
        .groupBy("k", SLICE_COLUMN)
        .count()
    )
    assert {
        key for key, slice_id, _ in collect_rows(slice_sizes_df) if slice_id is not None
    } == {0, None}
    assert max(size for _, _, size in collect_rows(slice_sizes_df)) < NUM_ROWS / 16


def test_non_skewed_keys_are_not_sliced(rows):
    assert Timeline.fit(rows.filter("k > 0"), ["k"], ["t", "id"]).cuts is None


@pytest.mark.parametrize(
    "kept", ["true", "t NOT BETWEEN 8 AND 30"], ids=["all rows", "slices left empty"]
)
def test_sliced_windows_match_standard_windows(rows, kept):
    timeline = Timeline.fit(rows, ["k"], ["t", "id"])
    window = Window.partitionBy("k").orderBy("t", "id")
    rows = rows.filter(kept)
    sliced_df = timeline.prepare(rows)

    lag_lead_df = timeline.with_neighbours(sliced_df, ["id"]).selectExpr(
        "id", "previous.id AS a", "following.id AS b"
    )
    assert_rows(
        lag_lead_df,
        *collect_rows(
            rows.select("id", lag("id").over(window), lead("id").over(window))
        ),
    )
    filled_df = timeline.fill_forward(sliced_df, "v").select("id", "v")
    assert_rows(
        filled_df,
        *collect_rows(rows.select("id", last("v", ignorenulls=True).over(window))),
    )
    numbered_df = timeline.numbered(sliced_df, "n").select("id", "n")
    assert_rows(
        numbered_df, *collect_rows(rows.select("id", row_number().over(window)))
    )


@pytest.mark.parametrize(
    "gap", [1, 2, 5], ids=["an instant each", "several slices long", "one per key"]
)
def test_sessions_are_merged_across_slice_boundaries(rows, gap):
    events_df = rows.filter("t IS NOT NULL").withColumn("at", timestamp_seconds("t"))
    timeline = Timeline.fit(events_df, ["k"], ["at", "id"])
    events_df = events_df.filter("t NOT IN (5, 7, 20, 21, 22)")
    expected, session_by_key = [], {}
    for event_time, event_id, key in sorted(
        collect_rows(events_df.select("t", "id", "k"))
    ):
        previous_time, session_start = session_by_key.get(key, (event_time, event_time))
        session_by_key[key] = event_time, (
            session_start if event_time - previous_time < gap else event_time
        )
        expected.append((event_id, session_by_key[key][1]))
    assert_rows(
        timeline.with_session_start(events_df, "start", gap).select(
            "id", unix_seconds("start")
        ),
        *expected,
    )
