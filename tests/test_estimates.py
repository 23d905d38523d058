"""Tests for sketch error bounds and load anomaly detection."""

import math
from bisect import bisect_left, bisect_right

import pytest

from playlake.audits.anomalies import (
    feed_anomaly_alerts,
    detect_load_anomalies,
    load_anomaly_alerts,
    compute_value_counts,
)
from playlake.audits.quality import find_hot_keys
from playlake.marts import sketches
from tests.comparison import run_sql
from tests.support import assert_rows, collect_rows


def test_approx_monthly_listeners_are_within_error_bounds(spark, data_dir):
    exact = run_sql(
        """
        SELECT track_id, CAST(date_trunc('month', stream_timestamp) AS DATE), count(DISTINCT user_id) FROM fact_stream
        WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND stream_timestamp IS NOT NULL GROUP BY ALL
        """,
        data_dir,
    )
    exact_counts = {
        (track, month): count
        for track, month, count in map(dict.values, exact.to_pylist())
    }
    estimates = {
        (track, month): count
        for track, month, count in collect_rows(
            sketches.approx_listeners(spark, data_dir)
        )
    }
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert sum(error > max(0.05 * count, 2) for error, count in errors) <= math.ceil(
        len(errors) / 100
    )
    assert all(error <= max(0.2 * count, 5) for error, count in errors)


def test_hll_sketch_size_is_bounded_at_high_cardinality(spark):
    df = spark.range(500_000).selectExpr(
        "id AS user_id", "1 AS track_id", "timestamp_seconds(0) stream_timestamp"
    )
    sketch_df = sketches.daily_listener_sketches(df)
    size, estimate = sketch_df.selectExpr(
        "length(listener_sketch)", "hll_sketch_estimate(listener_sketch)"
    ).first()
    assert size < 9_000
    assert estimate == pytest.approx(500_000, rel=0.05)


def test_duration_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        """
        SELECT CAST(date_trunc('week', stream_timestamp) AS DATE),
               coalesce(nullif(upper(trim(device_type, ' ')), ''), 'UNKNOWN'), list_sort(list(listen_duration))
        FROM (SELECT DISTINCT ON (stream_id) * FROM fact_stream ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC)
        WHERE stream_timestamp IS NOT NULL AND listen_duration IS NOT NULL GROUP BY ALL
        """,
        data_dir,
    )
    groups = {
        (week, device): values
        for week, device, values in map(dict.values, exact.to_pylist())
    }
    for week, device, plays, *estimates in collect_rows(
        sketches.approx_duration_quantiles(spark, data_dir)
    ):
        values, tolerance = groups.pop((week, device)), 0.005 * plays + 1
        assert plays == len(values) and estimates == sorted(estimates)
        for q, value in zip((0.5, 0.9, 0.99), estimates):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= q * plays
                <= bisect_right(values, value) + tolerance
            )
    assert not groups


@pytest.mark.parametrize(
    "hot_rows",
    ["id < 250", "id >= 49750", "id % 200 = 0"],
    ids=["first", "last", "spread"],
)
def test_hot_key_at_threshold_is_detected_regardless_of_row_distribution(
    spark, hot_rows
):
    df = spark.range(50_000, numPartitions=7).selectExpr(f"if({hot_rows}, -1, id) AS k")
    assert_rows(find_hot_keys(df, ["k"]), ("k", -1, 250))


@pytest.mark.parametrize(
    ("kept", "user", "device", "alerts"),
    [
        ("true", "id", "hash(id) % 3", []),
        ("hash(id, 1) % 10 = 0", "id", "hash(id) % 3", [("volume", None)]),
        (
            "true",
            "if(hash(id, 2) % 5 = 0, NULL, id)",
            "hash(id) % 3",
            [("null_rate", "user_id")],
        ),
        ("true", "id", "'unheard of'", [("value_mix", "device_type")]),
    ],
    ids=["usual", "short", "nulls", "new value"],
)
def test_alerts_only_on_anomalies_injected_into_last_load(
    spark, kept, user, device, alerts
):
    df = (
        spark.range(25_000)
        .selectExpr("id", "int(id % 5) AS load_no")
        .filter(f"load_no < 4 OR {kept}")
    )
    plays_df = df.selectExpr(
        "load_no",
        f"if(load_no < 4, id, {user}) AS user_id",
        f"if(load_no < 4, string(hash(id) % 3), string({device})) AS device_type",
    )
    checks_df = detect_load_anomalies(
        compute_value_counts("fact_stream", plays_df), ["fact_stream"]
    )
    assert_rows(
        checks_df.filter("is_alert").select("load_no", "check", "column_name"),
        *((4, *row) for row in alerts),
    )


def test_sample_data_alerts_only_on_empty_dim_date_load(spark, sample_dir):
    checks_df = load_anomaly_alerts(spark, sample_dir)
    assert checks_df.select("table_name").distinct().count() == 5
    assert_rows(
        checks_df.filter("is_alert").select("table_name", "check", "observed"),
        ("dim_date", "volume", 0.0),
    )


def test_earlier_feed_anomaly_does_not_mask_later_anomaly(spark, tmp_path):
    volume_expr = "CASE id WHEN 8 THEN 30 WHEN 11 THEN 3000 ELSE 1000 END"
    loads_df = spark.range(1, 15).selectExpr(
        "int(id) AS load_no", f"{volume_expr} AS n"
    )
    loads_df.selectExpr("load_no", "explode(sequence(1, n)) AS play_id").write.parquet(
        f"{tmp_path}/play_feed.parquet"
    )
    alerts_df = feed_anomaly_alerts(spark, str(tmp_path)).filter("is_alert")
    assert_rows(alerts_df.select("load_no", "check"), (8, "volume"), (11, "volume"))
