"""Batch cleaning transformations applied to the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from playlake.functions.measures import duration_class, miles_to_km
from playlake.functions.text import hyphens_to_spaces
from playlake.functions.time import event_time
from playlake.operators.columns import change_case, drop_columns
from playlake.operators.dedup import deduplicate
from playlake.operators.rescue import RESCUED_DATA_COLUMN
from playlake.tables import (
    APP_SESSIONS,
    ARTISTS,
    DATES,
    LOAD_COLUMN,
    PLAYLISTS,
    PLAYS,
    TRACKS,
    USERS,
)

# Letter case for the account columns, shared by feeds with different schemas.
ACCOUNT_CASES = {
    "user_name": "lower",
    "country": "UPPER",
    "tier": "title",
    "nickname": "upper",
}


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the account feed, keeping the latest change per user."""
    return deduplicate(
        USERS.read(spark, data_dir), USERS.keys, USERS.time, tie_break=[USERS.tie_break]
    )


def dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate playlist entries, keeping one arbitrary row intact per playlist and track."""
    return deduplicate(PLAYLISTS.read(spark, data_dir), PLAYLISTS.keys)


def change_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the user names and countries in the account feed."""
    return change_case(USERS.read(spark, data_dir), ["user_name", "country"])


def change_case_all_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase every string column in the artist table."""
    return change_case(ARTISTS.read(spark, data_dir))


def change_case_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `ACCOUNT_CASES` to the account feed. The mapping takes precedence over the column list."""
    return change_case(
        USERS.read(spark, data_dir), ["last_device"], column_cases=ACCOUNT_CASES
    )


def batch_refine_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each track, with names lowercased and commercial columns dropped."""
    return (
        TRACKS.read(spark, data_dir)
        .transform(deduplicate, TRACKS.keys, TRACKS.time, tie_break=[LOAD_COLUMN])
        .transform(change_case, ["track_name", "album_name"], to_upper=False)
        .transform(
            drop_columns,
            ["royalty_rate", "parent_track_id", RESCUED_DATA_COLUMN, "ALBUM_NAME"],
        )
    )


def artists_without_biography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the artist table's large text columns, which also prunes them from the scan."""
    return drop_columns(ARTISTS.read(spark, data_dir), ["bio", RESCUED_DATA_COLUMN])


def titles_without_hyphens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw track title alongside a version with hyphens replaced by spaces."""
    clean_name = hyphens_to_spaces("track_name").alias("clean_name")
    return TRACKS.read(spark, data_dir).select(
        TRACKS.key, LOAD_COLUMN, "track_name", clean_name
    )


def track_length_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and duration class of each raw track record."""
    duration_flag = duration_class(col("duration_sec")).alias("durationFlag")
    return TRACKS.read(spark, data_dir).select(
        TRACKS.key, LOAD_COLUMN, "duration_sec", duration_flag
    )


def calendar_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw calendar date with the event time that a streaming query derives from it."""
    dates_df = DATES.read(spark, data_dir)
    return dates_df.select(
        DATES.key,
        LOAD_COLUMN,
        DATES.time,
        event_time(dates_df, DATES.time).alias("event_time"),
    )


def distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance travelled in each app session, in miles and kilometres."""
    kilometres = miles_to_km(col("distance_miles")).alias("distance_km")
    return APP_SESSIONS.read(spark, data_dir).select(
        APP_SESSIONS.key, LOAD_COLUMN, "distance_miles", kilometres
    )


def plays_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct play records with their counts, partitioned by key so per-play operations need no shuffle.

    Duplicates are aggregated before the shuffle, so a heavily duplicated play does not cause partition skew.
    """
    plays = PLAYS.read(spark, data_dir)
    return (
        plays.groupBy(*plays.columns)
        .agg(count("*").alias("copies"))
        .repartition(PLAYS.key)
    )
