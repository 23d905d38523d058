"""Listener activity marts: sessions, retention, active users and per-user summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    grouping,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from playlake.functions.measures import credible_seconds
from playlake.functions.time import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    utc_week,
)
from playlake.operators.joins import lookup_join
from playlake.operators.timeline import Timeline
from playlake.session import get_sized_session
from playlake.tables import ARTISTS, PLAYS, TRACKS, USERS

SESSION_GAP_SECONDS = 30 * 60
ACTIVITY_SPANS_IN_DAYS = (1, 7, 28)


def listener_plays(raw_plays: DataFrame) -> DataFrame:
    """Return the latest record of each play, dropping those with a null user or timestamp."""
    return PLAYS.latest(raw_plays).dropna(subset=[USERS.key, PLAYS.time])


def listening_timeline(raw_plays: DataFrame) -> Timeline:
    """Build a timeline of plays, partitioned by user and ordered by event time."""
    return Timeline.fit(raw_plays, USERS.keys, [PLAYS.time, PLAYS.key])


def continues_session(previous_time: Column) -> Column:
    """Return whether a play is within the session gap of the previous one, or null for a user's first play."""
    return (
        micros_between(previous_time, PLAYS.time)
        < SESSION_GAP_SECONDS * MICROS_PER_SECOND
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user session. A gap of 30 minutes or more between plays starts a new session."""
    raw_plays = PLAYS.read(spark, data_dir)
    timeline = listening_timeline(raw_plays)
    plays = listener_plays(raw_plays).select(
        USERS.key, PLAYS.time, PLAYS.key, TRACKS.key, "listen_duration"
    )
    return (
        timeline.with_session_start(plays, "session_start", SESSION_GAP_SECONDS)
        .groupBy(USERS.key, "session_start")
        .agg(
            F.max(PLAYS.time).alias("last_play_at"),
            count("*").alias("plays"),
            count_distinct(TRACKS.key).alias("distinct_tracks"),
            F.sum(credible_seconds(col("listen_duration"))).alias("listen_seconds"),
        )
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that was active in each week since sign-up."""
    cohorts = (
        USERS.current(spark, data_dir)
        .select(USERS.key, trunc("signup_date", "week").alias("cohort_week"))
        .dropna()
    )
    active_weeks = listener_plays(PLAYS.read(spark, data_dir)).select(
        USERS.key, utc_week(PLAYS.time).alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    return (
        active_weeks.distinct()
        .join(cohorts, USERS.key)
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("active_users"))
        .join(
            cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size")),
            "cohort_week",
        )
        .select("cohort_week", "weeks_since", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of 1-day, 7-day and 28-day active listeners, and new listeners, for each day with a play.

    Each listener is counted once per date, based on their most recent active day. An active day covers the dates
    until the next one (`reach`), so counts can be pre-aggregated by day and reach before exploding the date ranges.
    """
    max_window_days = max(ACTIVITY_SPANS_IN_DAYS)
    user_window = Window.partitionBy(USERS.key).orderBy("day")
    active_days = (
        listener_plays(PLAYS.read(spark, data_dir))
        .select(USERS.key, utc_date(PLAYS.time).alias("day"))
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(user_window), "day"), lit(max_window_days)
            ).alias("reach"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
    )
    days_ago = col("days_ago")

    def count_listeners(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        active_days.groupBy("day", "reach", "is_first")
        .count()
        .withColumn("days_ago", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", days_ago).alias("play_date"))
        .agg(
            *(
                count_listeners(days_ago < days).alias(f"active_{days}d")
                for days in ACTIVITY_SPANS_IN_DAYS
            ),
            count_listeners((days_ago == 0) & col("is_first")).alias("new_listeners"),
        )
        .filter(col("active_1d") > 0)
    )


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current user with their activity metrics and most played artist."""
    spark = get_sized_session(PLAYS.read(spark, data_dir))
    plays = (
        PLAYS.current(spark, data_dir)
        .dropna(subset=USERS.key)
        .withColumn("day", utc_date(PLAYS.time))
    )
    # Aggregate by (user, track) and (user, day) in one pass. Only the per-track rows hold play counts.
    grouped = plays.groupingSets(
        [[USERS.key, TRACKS.key], [USERS.key, "day"]], USERS.key, TRACKS.key, "day"
    ).agg(
        (count("*") * grouping("day")).alias("plays"),
        F.max(PLAYS.time).alias("last_play_at"),
    )
    track_artists = TRACKS.current(spark, data_dir).select(
        col(TRACKS.key).alias("known_track"), ARTISTS.key
    )
    # Per-day rows have a null track and never match. Shuffle them by user ID to avoid null-key skew.
    join_condition = (
        coalesce(TRACKS.key, USERS.key) == col("known_track")
    ) & isnotnull(TRACKS.key)
    per_artist = (
        lookup_join(grouped, track_artists, join_condition)
        .groupBy(USERS.key, ARTISTS.key)
        .agg(
            F.sum("plays").alias("plays"),
            count(TRACKS.key).alias("distinct_tracks"),
            count("day").alias("active_days"),
            F.max("last_play_at").alias("last_play_at"),
        )
    )
    count_cols = ["plays", "distinct_tracks", "active_days"]
    artist_sort_key = when(isnotnull(ARTISTS.key), struct(-col("plays"), ARTISTS.key))
    activity = per_artist.groupBy(USERS.key).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.max("last_play_at").alias("last_play_at"),
        min_by(ARTISTS.key, artist_sort_key).alias("top_artist_id"),
    )
    users = (
        USERS.current(spark, data_dir)
        .select(USERS.key, "tier")
        .dropna(subset=USERS.key)
    )
    return users.join(activity, USERS.key, "left").fillna(0, count_cols)
