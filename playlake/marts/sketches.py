"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from playlake.functions.time import utc_date, utc_week
from playlake.lakehouse import Lakehouse
from playlake.marts.listening import device
from playlake.sinks.catalog import publish
from playlake.tables import PLAYS, TRACKS, USERS

# 2^13 HyperLogLog registers: at most 8 KB per sketch and a standard error of 1.2%.
SKETCH_PRECISION = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_listener_sketches(raw_plays: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per track and day. Duplicate records do not affect the result."""
    return (
        raw_plays.dropna(subset=[USERS.key, TRACKS.key, PLAYS.time])
        .groupBy(TRACKS.key, utc_date(PLAYS.time).alias("play_date"))
        .agg(hll_sketch_agg(USERS.key, SKETCH_PRECISION).alias("listener_sketch"))
    )


def listeners_per_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge sketches to estimate distinct listeners per track and `period`, an expression over `play_date`."""
    merged_sketch = hll_union_agg("listener_sketch")
    return sketches.groupBy(TRACKS.key, period).agg(
        hll_sketch_estimate(merged_sketch).alias("listeners")
    )


def approx_listeners(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the gold table `daily_listener_sketches` and estimate monthly distinct listeners per track."""
    table = (lake or Lakehouse.temporary(spark)).gold("daily_listener_sketches")
    sketches = publish(daily_listener_sketches(PLAYS.read(spark, data_dir)), table)
    return listeners_per_period(
        sketches, trunc("play_date", "month").alias("month_start")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 listen duration per week and device."""
    estimates = percentile_approx(
        "listen_duration", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        PLAYS.current(spark, data_dir)
        .dropna(subset=[PLAYS.time, "listen_duration"])
        .groupBy(utc_week(PLAYS.time).alias("week_start"), device())
        .agg(
            count("*").alias("plays"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
