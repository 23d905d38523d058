"""Subscription marts: tier transitions and daily account counts per tier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    timestamp_micros,
    unix_micros,
)

from playlake.functions.text import label, label_or_unknown
from playlake.functions.time import days_between, utc_date, utc_month
from playlake.operators.scd import build_version_timeline
from playlake.operators.timeline import Timeline
from playlake.tables import DATES, USERS


def _tier_versions(spark: SparkSession, data_dir: str) -> tuple[Timeline, DataFrame]:
    changes = USERS.read(spark, data_dir).select(
        USERS.key, *USERS.versioning.order, "tier"
    )
    return build_version_timeline(changes, USERS.versioning)


def _tier_entries(timeline: Timeline, versions: DataFrame) -> DataFrame:
    """Return the versions in which a user's tier changes, with the prior tier in `previous`."""
    return timeline.with_neighbours(versions, ["tier"]).filter(
        ~col("tier").eqNullSafe(col("previous.tier"))
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions per month, with the mean number of days spent in the previous tier."""
    timeline, versions = _tier_versions(spark, data_dir)
    tier_changes = _tier_entries(
        timeline, versions.withColumn("tier", label("tier")).dropna(subset="tier")
    )
    previous = col("previous")
    return (
        timeline.with_neighbours(tier_changes, ["tier", USERS.time])
        .filter(previous.isNotNull())
        .groupBy(
            utc_month(USERS.time).alias("month_start"),
            previous["tier"].alias("from_tier"),
            col("tier").alias("to_tier"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct(USERS.key).alias("movers"),
            avg(days_between(previous[USERS.time], USERS.time)).alias(
                "mean_days_before"
            ),
        )
    )


def daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each tier at the start of every calendar day.

    Each transition contributes +1 to the new tier and -1 to the old one. Only the running totals are exploded
    across the calendar, which avoids generating a row per account and day.
    """
    timeline, versions = _tier_versions(spark, data_dir)
    tier_changes = _tier_entries(
        timeline, versions.withColumn("tier", label_or_unknown("tier"))
    )
    effective_date = date_add(
        utc_date(timestamp_micros(unix_micros(USERS.time) - 1)), 1
    )
    deltas = stack(lit(2), "tier", lit(1), "previous.tier", lit(-1)).alias(
        "tier", "step"
    )
    tier_window = Window.partitionBy("tier").orderBy("day")
    totals = (
        tier_changes.select(effective_date.alias("day"), deltas)
        .dropna(subset="tier")
        .groupBy("tier", "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "accounts": F.sum("step").over(tier_window),
                "next_day": lead("day").over(tier_window),
            }
        )
    )
    calendar = DATES.read(spark, data_dir).select(
        col(DATES.time).alias("snapshot_date")
    )
    first_day, last_day = (
        calendar.agg(agg_fn("snapshot_date")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        totals.withColumns(
            {
                "since": greatest("day", first_day),
                "until": least(col("next_day") - 1, last_day),
            }
        )
        .filter((col("accounts") > 0) & (col("since") <= col("until")))
        .select(
            explode(sequence("since", "until")).alias("snapshot_date"),
            "tier",
            "accounts",
        )
        .join(calendar, "snapshot_date", "left_semi")
    )
