"""Plays and playlist entries joined to their dimensions."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlake.operators.joins import as_of_joins
from playlake.operators.spec_join import JoinEntry, join_by_spec
from playlake.plans.silver import RECIPES
from playlake.tables import (
    ARTISTS,
    DATES,
    PLAYLISTS,
    PLAYS,
    STAR_TABLES,
    TRACKS,
    USERS,
    SourceTable,
    read_table,
)

STAR_SPEC = (
    JoinEntry(PLAYS.name, "play", "play.stream_id, play.listen_duration"),
    JoinEntry(
        USERS.name,
        "account",
        "account.user_id, account.user_name",
        "play.user_id = account.user_id",
    ),
    JoinEntry(
        TRACKS.name,
        "track",
        "track.track_id, track.track_name",
        "play.track_id = track.track_id",
    ),
)

SNOWFLAKE_SPEC = (
    JoinEntry(PLAYS.name, "play", "play.stream_id, play.listen_duration"),
    JoinEntry(
        TRACKS.name,
        "track",
        "track.track_id, track.track_name",
        "play.track_id = track.track_id",
    ),
    JoinEntry(
        ARTISTS.name,
        "artist",
        "artist.artist_id, artist.artist_name, artist.genre",
        "track.artist_id = artist.artist_id",
    ),
    JoinEntry(
        DATES.name,
        "calendar",
        "calendar.date, calendar.is_holiday",
        "play.date_key = calendar.date_key",
    ),
)

LATER_CHANGES_SPEC = (
    JoinEntry(
        PLAYLISTS.name,
        "entry",
        "entry.playlist_id, entry.track_id, entry.updated_at AS entry_at",
    ),
    JoinEntry(
        TRACKS.name,
        "track",
        "track.track_name, track.updated_at AS changed_at",
        "entry.track_id = track.track_id AND track.updated_at > entry.updated_at",
        count_by=("track_id", "track_name", "updated_at"),
    ),
)

CAPTION_SPEC = (
    JoinEntry(
        TRACKS.name,
        "track",
        "track.track_id, track.load_no, concat_ws(', ', track.track_name, track.album_name) AS caption",
    ),
)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to users and tracks after applying the silver transformations to all three tables."""
    views = {
        entry.table: f"refined_{entry.table}_{uuid.uuid4().hex}" for entry in STAR_SPEC
    }
    try:
        for name, view in views.items():
            RECIPES[name](read_table(spark, data_dir, name)).createTempView(view)
        return join_by_spec(STAR_SPEC, lambda name: spark.table(views[name]))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def snowflake_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to its track, the track's artist and the date dimension."""
    tables = {table.name: table for table in STAR_TABLES}
    return join_by_spec(
        SNOWFLAKE_SPEC, lambda name: tables[name].current(spark, data_dir)
    )


def theta_spec_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw playlist entry to every later change to its track."""
    return join_by_spec(
        LATER_CHANGES_SPEC, lambda name: read_table(spark, data_dir, name)
    )


def spec_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a caption for each raw track record. A single-entry spec is a projection with no join."""
    return join_by_spec(CAPTION_SPEC, lambda name: read_table(spark, data_dir, name))


def with_dimensions_as_of_play(
    plays: DataFrame,
    raw_plays: DataFrame,
    data_dir: str,
    columns_by_dimension: Mapping[SourceTable, Sequence[str]],
) -> DataFrame:
    """Add a struct column named after each dimension, holding its requested columns as of each play's timestamp."""
    histories = {}
    for dimension, columns in columns_by_dimension.items():
        changes_df = dimension.read(plays.sparkSession, data_dir)
        change_spec = dimension.versioning
        histories[dimension.name] = (
            changes_df.select(dimension.key, *change_spec.order, *columns),
            change_spec,
        )
    return as_of_joins(plays, [PLAYS.time, PLAYS.key], histories, raw_plays)


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to the user and track versions that were valid at its timestamp."""
    raw_plays = PLAYS.read(spark, data_dir)
    plays = PLAYS.latest(raw_plays).select(PLAYS.key, PLAYS.time, USERS.key, TRACKS.key)
    joined_df = with_dimensions_as_of_play(
        plays,
        raw_plays,
        data_dir,
        {TRACKS: ["duration_sec"], USERS: ["tier", "country"]},
    )
    user = col(USERS.name)
    track = col(TRACKS.name)
    return joined_df.select(
        *plays.columns,
        user[USERS.time].alias("user_valid_from"),
        user["tier"].alias("tier"),
        user["country"].alias("country"),
        track[TRACKS.time].alias("track_valid_from"),
        track["duration_sec"].alias("duration_sec"),
    )
