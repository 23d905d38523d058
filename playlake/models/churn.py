"""Churn prediction for recently active listeners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, log, log1p, sqrt, when

from playlake.functions.time import days_between, instant
from playlake.marts.listeners import listener_plays
from playlake.models.logistic import fit_and_score
from playlake.scratch import materialize
from playlake.tables import PLAYS, USERS

SCORING_TIME = "2025-03-10 00:00:00"
# Listeners are active if they played in the last LOOKBACK_DAYS, and churn if inactive for the next CHURN_INACTIVITY_DAYS.
LOOKBACK_DAYS = 42
CHURN_INACTIVITY_DAYS = 21


def churn_prediction(
    spark: SparkSession, data_dir: str, score_at: str = SCORING_TIME
) -> DataFrame:
    """Return the churn probability and actual outcome for each listener active at `score_at` (UTC).

    The model is trained on a snapshot from CHURN_INACTIVITY_DAYS earlier, whose labels are known by `score_at`.
    """
    day_offset = days_between(instant(score_at), PLAYS.time)
    activity = materialize(
        listener_plays(PLAYS.read(spark, data_dir))
        .withColumn("day", floor(day_offset))
        .filter(
            col("day").between(
                -CHURN_INACTIVITY_DAYS - LOOKBACK_DAYS, CHURN_INACTIVITY_DAYS - 1
            )
        )
        .groupBy(USERS.key, "day")
        .agg(F.max(PLAYS.time).alias(PLAYS.time))
    )
    scored = fit_and_score(
        _active_listeners(activity, instant(score_at), today=-CHURN_INACTIVITY_DAYS),
        _active_listeners(activity, instant(score_at), today=0),
        "churned",
        numbers=["silence", "regularity", "missed_days"],
        penalty=0.01,
    )
    return scored.select(
        USERS.key,
        "last_play_at",
        "churned",
        col("probability").alias("churn_probability"),
    )


def _active_listeners(
    activity: DataFrame, reference_time: Column, today: int
) -> DataFrame:
    """Return listeners active at the start of day offset `today`, with features from before it and labels from after."""
    day = col("day")
    in_lookback = day.between(today - LOOKBACK_DAYS, today - 1)
    listeners = activity.groupBy(USERS.key).agg(
        count_if(in_lookback).alias("active_days"),
        F.min(when(in_lookback, day)).alias("first_day"),
        F.max(when(in_lookback, col(PLAYS.time))).alias("last_play_at"),
        (count_if(day.between(today, today + CHURN_INACTIVITY_DAYS - 1)) == 0).alias(
            "churned"
        ),
    )
    last_day = days_between(reference_time, "last_play_at")
    # Smooth the denominator by 7 days so that a single active day does not look like daily activity.
    active_share = col("active_days") / (last_day - col("first_day") + 7)
    return listeners.filter(col("active_days") > 0).withColumns(
        {
            "silence": sqrt(today - last_day),
            "regularity": log("active_days"),
            "missed_days": log1p((today - last_day) * active_share),
        }
    )
