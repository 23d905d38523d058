"""Boundary tests for marts and audits, using small synthetic inputs and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playlake.audits.ingestion import lateness_profile
from playlake.audits.keys import orphan_keys
from playlake.marts.listeners import listening_sessions, rolling_active_listeners
from playlake.marts.listening import artist_royalties
from playlake.marts.subscriptions import tier_transitions
from tests.made_up_tables import write_tables
from tests.support import assert_rows, at


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes source tables. `load_no` defaults to 1 and omitted data columns to null."""

    def write(**rows_by_table: list[dict]) -> str:
        write_tables(tmp_path, loads=())
        for name, records in rows_by_table.items():
            path = tmp_path / f"{name}.parquet"
            rows = [
                {"load_no": 1, "stream_id": i, "change_id": i, **record}
                for i, record in enumerate(records)
            ]
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
        return str(tmp_path)

    return write


def play(timestamp: str, **columns) -> dict:
    return {"user_id": 1, "track_id": 1, "stream_timestamp": at(timestamp), **columns}


def test_session_ends_after_gap_of_exactly_30_minutes(spark, tables):
    plays = [
        play("10:00", listen_duration=7_200),
        play("10:29:59.999999", listen_duration=7_201, track_id=None),
        play("10:59:59.999999", listen_duration=-1),
    ]
    first = (1, at("10:00"), at("10:29:59.999999"), 2, 1, 7_200)
    second = (1, *[at("10:59:59.999999")] * 2, 1, 1, 0)
    assert_rows(listening_sessions(spark, tables(fact_stream=plays)), first, second)


def test_active_listener_windows_span_exactly_7_and_28_days(spark, tables):
    plays = [
        play(f"2025-01-{day:02}", user_id=int(day > 1)) for day in (1, 7, 8, 28, 29)
    ]
    expected_counts = {
        1: (1, 1, 1, 1),
        7: (1, 2, 2, 1),
        8: (1, 1, 2, 0),
        28: (1, 1, 2, 0),
        29: (1, 1, 1, 0),
    }
    active_df = rolling_active_listeners(spark, tables(fact_stream=plays))
    assert_rows(
        active_df,
        *((date(2025, 1, day), *counts) for day, counts in expected_counts.items()),
    )


def test_tier_transitions_ignore_case_whitespace_and_blank_tiers(spark, tables):
    tiers = {
        "2025-01-01 12:00": "free",
        "2025-01-10": " FREE",
        "2025-01-20": "",
        "2025-02-01": "plus",
    }
    users = [
        {"user_id": 1, "tier": tier, "updated_at": at(ts)} for ts, tier in tiers.items()
    ]
    assert_rows(
        tier_transitions(spark, tables(dim_user=users)),
        (date(2025, 2, 1), "FREE", "PLUS", 1, 1, 30.5),
    )


def test_royalties_require_30_seconds_and_use_point_in_time_rate(spark, tables):
    rates = {"10:00": Decimal("0.000001"), "11:00": Decimal(2)}
    tracks = [
        {"track_id": 1, "artist_id": 5, "royalty_rate": r, "updated_at": at(ts)}
        for ts, r in rates.items()
    ]
    durations = {"09:59": 30, "10:59:59.999999": 30, "11:00": 30, "12:00": 29}
    plays = [play(ts, listen_duration=seconds) for ts, seconds in durations.items()]
    royalties_df = artist_royalties(spark, tables(fact_stream=plays, dim_track=tracks))
    month = date(2025, 1, 1)
    assert_rows(
        royalties_df,
        (month, None, None, 1, 1, Decimal(0)),
        (month, 5, None, 2, 0, Decimal("2.000001")),
    )
    assert dict(royalties_df.dtypes)["amount"] == "decimal(19,6)"


def test_row_exactly_at_lateness_threshold_is_late(spark, tables):
    plays = [
        play("12:00"),
        play("11:00", load_no=2),
        play("11:00:00.000001", load_no=2),
        play("12:01", load_no=2),
    ]
    profile_df = lateness_profile(spark, tables(fact_stream=plays)).filter(
        "delay_hours <= 6"
    )
    assert_rows(profile_df, (0, 2, 0.5, 2), (1, 1, 0.25, 1), (6, 0, 0.0, 0))


def test_fact_in_same_load_as_dimension_key_is_not_orphaned(spark, tables):
    plays = [
        {"user_id": 1},
        {"user_id": 1, "load_no": 2},
        {"user_id": 2, "load_no": 2},
        {},
    ]
    orphans_df = orphan_keys(
        spark, tables(fact_stream=plays, dim_user=[{"user_id": 1, "load_no": 2}])
    )
    assert_rows(
        orphans_df,
        ("dim_user", 1, "late", 2, 1, 1),
        ("dim_user", 2, "missing", None, 2, 1),
    )
