"""Tests for column cleanup operators and scalar expressions."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from playlake.functions import time
from playlake.functions.measures import credible_seconds, duration_class, miles_to_km
from playlake.functions.text import hyphens_to_spaces, label_or_unknown
from playlake.operators.columns import change_case, drop_columns
from tests.support import assert_rows, at


def test_change_case_defaults_to_all_string_columns(frame):
    df = frame("`a.b` string, n int, c string", ("straße é", 1, None))
    assert_rows(change_case(df), ("STRASSE É", 1, None))
    assert change_case(df).dtypes == df.dtypes


def test_change_case_with_empty_column_list_is_noop(frame):
    assert_rows(change_case(frame("a string", ("aB",)), []), ("aB",))


def test_lower_case_follows_full_unicode_rules(frame):
    assert_rows(
        change_case(frame("a string", ("ΟΔΟΣ İ",)), ["a"], to_upper=False),
        ("ΟΔΟΣ İ".lower(),),
    )


def test_change_case_rejects_missing_listed_column(frame):
    with pytest.raises(ValueError, match="absent"):
        change_case(frame("a string"), ["a", "absent"])


def test_case_map_overrides_column_list_and_skips_missing_columns(frame):
    df = frame("a string, b string, c string", ("aB", "aB", "aB"))
    cases = {"a": "UPPER", "b": "title", "absent": "upper"}
    assert_rows(change_case(df, ["c"], column_cases=cases), ("AB", "ab", "aB"))
    assert_rows(change_case(df, ["c"], column_cases={}), ("aB", "aB", "AB"))


def test_drop_columns_matches_exact_names_only(frame):
    assert drop_columns(
        frame("a int, b int, `c.d` int"), ["b", "A", "absent"]
    ).columns == ["a", "c.d"]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (hyphens_to_spaces, "string", {"a-b--c–d": "a b  c–d", None: None}),
        (
            label_or_unknown,
            "string",
            {" tv ": "TV", "\ttv": "\tTV", "  ": "UNKNOWN", None: "UNKNOWN"},
        ),
        (
            duration_class,
            "int",
            {
                -1: "low",
                149: "low",
                150: "medium",
                299: "medium",
                300: "high",
                None: "high",
            },
        ),
        (credible_seconds, "int", {-1: 0, 0: 0, 7200: 7200, 7201: 0, None: 0}),
        (
            miles_to_km,
            "double",
            {
                0.0: 0.0,
                -1.0: -float(np.float32(1.60934)),
                1e300: float("inf"),
                None: None,
            },
        ),
        (
            time.utc_date,
            "timestamp",
            {at("1969-12-31 23:59:59.999999"): date(1969, 12, 31), None: None},
        ),
        (time.utc_hour, "timestamp", {at("1969-12-31 23:59:59.5"): 23, at("00:00"): 0}),
        (
            time.utc_week,
            "timestamp",
            {
                at("2025-01-05 23:59"): date(2024, 12, 30),
                at("2025-01-06"): date(2025, 1, 6),
            },
        ),
    ],
)
def test_scalar_expression(spark, frame, function, kind, cases):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    df = frame(f"value {kind}", *((value,) for value in cases))
    assert_rows(df.select("value", function(col("value"))), *cases.items())


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        ("date", date(2025, 1, 1), at("00:00")),
        ("timestamp_ntz", datetime(2025, 1, 1, 0, 0, 0, 7), at("00:00:00.000007")),
        ("string", "2025-03-09 02:30:00", at("2025-03-09 02:30")),
        ("string", "2025-02-29 00:00:00", None),
        ("string", "2025-1-1 00:00:00", None),
        ("string", "2025-01-01 00:00:00 UTC", None),
        ("string", "2025-01-01 00:00:00 Z", None),
        ("string", "2025-01-01 00:00:00 +01:00", None),
        ("bigint", 1_735_689_600_123, at("00:00:00.123")),
        ("bigint", 2**63 - 1, None),
        ("int", 1_000, at("1970-01-01 00:00:01")),
    ],
)
def test_event_time_is_parsed_as_utc(spark, frame, kind, value, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = frame(f"value {kind}", (value,))
    assert_rows(df.select(time.event_time(df, "value")), (expected,))


@pytest.mark.parametrize(
    ("pattern", "text"),
    [
        ("dd.MM.yyyy 'zu' HH", "01.01.2025 zu 10"),
        ("yyyyMMdd HH:mmXXX", "20250101 12:00+02:00"),
    ],
)
def test_event_time_supports_custom_patterns(frame, pattern, text):
    df = frame("value string", (text,), (text + " and more",))
    assert_rows(
        df.select(time.event_time(df, "value", pattern)), (at("10:00"),), (None,)
    )


def test_event_time_is_null_for_malformed_years(frame):
    # These synthetic values are intentionally malformed.
    years = "+999999", "-999999999", "+02025", "02025", "-2025", "9" * 30, "٢٠٢٥"
    df = frame("value string", *((f"{year}-01-01 00:00:00",) for year in years))
    assert_rows(df.select(time.event_time(df, "value")), *[(None,)] * len(years))
