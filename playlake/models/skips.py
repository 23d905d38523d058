"""Skip prediction for plays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, log, zeroifnull

from playlake.functions.measures import SKIP_BELOW_SECONDS
from playlake.functions.text import label_or_unknown
from playlake.functions.time import instant
from playlake.models.logistic import fit_and_score
from playlake.operators.joins import lookup_join
from playlake.scratch import materialize_with_metrics
from playlake.tables import PLAYS, TRACKS, USERS

TRAINING_CUTOFF = "2025-03-17 00:00:00"
# Pseudo-counts that shrink the skip rates of users and tracks with few plays toward the overall rate.
PRIOR_PLAYS = {USERS.key: 6, TRACKS.key: 30}


def skip_prediction(
    spark: SparkSession, data_dir: str, learn_before: str = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the plays before `learn_before` (UTC) and predict the skip probability of the remaining plays.

    The features are the historical user and track skip rates, the device, the user's tier and whether the
    track's duration is at or below the skip threshold.
    """
    duration = col("listen_duration")
    is_train = col("is_example")
    plays, metrics = materialize_with_metrics(
        PLAYS.current(spark, data_dir)
        .filter(isnotnull(PLAYS.time) & (duration >= 0))
        .select(
            PLAYS.key,
            USERS.key,
            TRACKS.key,
            label_or_unknown("device_type").alias("device_type"),
            (duration < SKIP_BELOW_SECONDS).alias("skipped"),
            (col(PLAYS.time) < instant(learn_before)).alias("is_example"),
        ),
        rate=(count_if(is_train & col("skipped")) + 1) / (count_if(is_train) + 2),
    )
    attributes = {
        USERS.key: USERS.current(spark, data_dir).select(
            USERS.key, label_or_unknown("tier").alias("tier")
        ),
        TRACKS.key: TRACKS.current(spark, data_dir).select(
            TRACKS.key,
            col("duration_sec").between(1, SKIP_BELOW_SECONDS).alias("is_short"),
        ),
    }
    features = plays
    train_plays = plays.filter(is_train)
    for key, prior_plays in PRIOR_PLAYS.items():
        skip_stats = train_plays.groupBy(key).agg(
            count("*").alias("plays"), count_if("skipped").alias("skips")
        )
        features = (
            lookup_join(features, skip_stats.join(attributes[key], key, "full"), key)
            .withColumn(f"{key}_odds", _smoothed_log_odds(metrics["rate"], prior_plays))
            .drop("plays", "skips")
        )
    scored = fit_and_score(
        features.filter(is_train),
        features.filter(~is_train),
        "skipped",
        numbers=[f"{key}_odds" for key in PRIOR_PLAYS],
        categories=["device_type", "tier", "is_short"],
    )
    return scored.select(
        PLAYS.key, "skipped", col("probability").alias("skip_probability")
    )


def _smoothed_log_odds(overall_rate: float, prior_plays: int) -> Column:
    """Return the smoothed log odds of `skips` out of `plays`, using leave-one-out counts for training rows."""
    is_train = col("is_example")
    plays = zeroifnull(col("plays") - is_train.cast("int")) + prior_plays
    skips = (
        zeroifnull(col("skips") - (is_train & col("skipped")).cast("int"))
        + prior_plays * overall_rate
    )
    return log(skips / (plays - skips))
