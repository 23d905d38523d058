"""Replays of the streaming jobs, with one run per archived delivery."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlake.audits.quality import PLAY_RULES
from playlake.concurrency import run_concurrently
from playlake.lakehouse import Lakehouse
from playlake.plans.gold import USER_RULES
from playlake.replays.gold import deliver_to_silver
from playlake.sinks.catalog import FORMATS
from playlake.sources.deliveries import rows_as_of_load
from playlake.streaming.hourly import append_closed_hours
from playlake.streaming.late_rows import capture_late_rows
from playlake.streaming.runner import append_to_table
from playlake.streaming.staging import quarantine, stage
from playlake.streaming.star import append_enriched_plays, refresh_wide_plays
from playlake.streaming.track_totals import update_track_totals
from playlake.tables import PLAYLISTS, PLAYS, TRACKS, USERS, SourceTable


def replay_streams(
    spark: SparkSession, data_dir: str, sources: Sequence[SourceTable], job: Callable
) -> DataFrame:
    """Run `job` once per delivery with a stream for each source and a target `table`, and return that table."""
    lake = Lakehouse.temporary(spark)
    target = lake.gold("result")
    for _ in deliver_to_silver(
        spark, data_dir, lake, [source.name for source in sources]
    ):
        job(
            *(
                spark.readStream.table(lake.silver(source.name).name)
                for source in sources
            ),
            table=target,
        )
    return spark.table(target.name)


def stream_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream of playlist entries to a catalog table and return its contents."""
    return replay_streams(spark, data_dir, [PLAYLISTS], append_to_table)


def sink_format_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tracks into one silver table per file format and return the union of those tables."""
    lake = Lakehouse.temporary(spark)
    tables = {
        file_format: lake.silver(f"tracks_{file_format}") for file_format in FORMATS
    }

    def append_tracks(file_format: str) -> None:
        append_to_table(
            spark.readStream.table(lake.silver(TRACKS.name).name),
            tables[file_format],
            None,
            file_format,
        )

    for _ in deliver_to_silver(spark, data_dir, lake, [TRACKS.name]):
        run_concurrently(spark, append_tracks, FORMATS)
    run_concurrently(spark, append_tracks, FORMATS)
    sink_dfs = (
        spark.table(tables[fmt].name).select(lit(fmt).alias("sink_format"), "*")
        for fmt in FORMATS
    )
    return reduce(DataFrame.union, sink_dfs)


def table_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage users incrementally from the silver table, dropping rows without a user ID."""
    return replay_streams(spark, data_dir, [USERS], partial(stage, rules=USER_RULES))


def expect_all_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the play records that pass every data quality rule."""
    return replay_streams(spark, data_dir, [PLAYS], partial(stage, rules=PLAY_RULES))


def quarantined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play records rejected during staging, each with its failed rules."""
    return replay_streams(
        spark, data_dir, [PLAYS], partial(quarantine, rules=PLAY_RULES)
    )


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play records that arrived over an hour late, each with the cutoff it missed."""
    return replay_streams(
        spark, data_dir, [PLAYS], partial(capture_late_rows, time_column=PLAYS.time)
    )


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play record counts and listening time by closed hourly window and device."""
    return replay_streams(spark, data_dir, [PLAYS], append_closed_hours)


def stream_track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play counts and listening time by track, using the latest record for each play."""
    return replay_streams(spark, data_dir, [PLAYS], update_track_totals)


def stream_star_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the latest user and track attributes, refreshing rows when either dimension changes."""
    return replay_streams(spark, data_dir, [PLAYS, USERS, TRACKS], refresh_wide_plays)


def stream_star_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play record with the user and track attributes as of its delivery."""
    lake = Lakehouse.temporary(spark)
    target = lake.gold("enriched_plays")
    users = USERS.read(spark, data_dir)
    tracks = TRACKS.read(spark, data_dir)
    for load_no in deliver_to_silver(spark, data_dir, lake, [PLAYS.name]):
        plays = spark.readStream.table(lake.silver(PLAYS.name).name)
        append_enriched_plays(
            plays,
            rows_as_of_load(users, load_no),
            rows_as_of_load(tracks, load_no),
            target,
        )
    return spark.table(target.name)
