"""Replay the end-to-end jobs spanning bronze, silver and gold, with one run per delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from playlake.lakehouse import Lakehouse
from playlake.operators.joins import lookup_join
from playlake.plans.attach import register_lake_tables
from playlake.plans.daily import read_current_star, run_daily
from playlake.plans.gold import PLAY_FLOW, refresh_flow
from playlake.plans.ingest import FULL_HISTORY
from playlake.plans.rebuild import diff_rebuilt_table, rebuild
from playlake.plans.silver import VERSION_RECIPES, refine_table
from playlake.replays.bronze import ingest_final_state, replay_ingestion
from playlake.sinks.catalog import publish
from playlake.sinks.keyed_table import ScdTable
from playlake.sources.deliveries import (
    replay_deliveries,
    rows_as_of_load,
    list_load_numbers,
    source_as_of_load,
)
from playlake.tables import ARTISTS, LOAD_COLUMN, PLAYS, STAR_TABLES, TRACKS


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job once per delivery and return the current view of the gold star schema."""
    lake = Lakehouse.temporary(spark)
    archives = {table.name: table.read(spark, data_dir) for table in STAR_TABLES}
    for load_no in list_load_numbers(*archives.values()) or [None]:
        run_daily(spark, source_as_of_load(archives, load_no), lake)
    return read_current_star(spark, lake)


def backfill_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold plays after a full backfill and rebuild, labeled 'added', 'replaced' or 'same'."""
    lake = Lakehouse.temporary(spark)
    archive_df = PLAYS.read(spark, data_dir)
    recipe = VERSION_RECIPES[PLAYS.name]
    replay_ingestion(spark, data_dir, lake, [PLAYS])
    refine_table(
        spark, lake, PLAYS.name, replace(recipe, lateness=None), archive_df.schema
    )
    refresh_flow(spark, lake, PLAY_FLOW)

    ingest_final_state(spark, data_dir, lake, PLAYS, from_date=FULL_HISTORY)
    new_lake = rebuild(spark, lake, "rebuilt", {PLAYS.name: recipe}, [PLAY_FLOW])
    old_df, new_df = (
        spark.table(generation.gold(PLAYS.name).name) for generation in (lake, new_lake)
    )
    return diff_rebuilt_table(old_df, new_df, PLAYS.versioning)


def lake_reopen(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reopen a lakehouse from its path in a new session and count tracks and play records per artist.

    The first session populates a new lakehouse at `root`, or at a temporary path, by appending plays, merging tracks
    and publishing artists. The second registers the tables under unused database names and queries them by name.
    """
    lake = Lakehouse.temporary(spark)
    lake = replace(lake, root=root or lake.root)
    archives = {
        table: table.read(spark, data_dir) for table in (PLAYS, TRACKS, ARTISTS)
    }
    for load_no in replay_deliveries(
        spark, {lake.bronze(table.name): df for table, df in archives.items()}
    ):
        refine_table(spark, lake, PLAYS.name)
        tracks_df = archives[TRACKS].filter(col(LOAD_COLUMN) == load_no)
        ScdTable(spark, lake.gold(TRACKS.name), TRACKS.versioning).merge(tracks_df)
        artists_df = rows_as_of_load(archives[ARTISTS], load_no).filter(
            isnotnull(ARTISTS.time)
        )
        publish(ARTISTS.latest(artists_df), lake.gold(ARTISTS.name))

    new_session = spark.newSession()
    reopened_lake = Lakehouse(lake.root, f"{lake.prefix}later_")
    register_lake_tables(new_session, reopened_lake)
    play_counts_df = (
        new_session.table(reopened_lake.silver(PLAYS.name).name)
        .groupBy(TRACKS.key)
        .count()
    )
    artist_counts_df = (
        lookup_join(
            new_session.table(reopened_lake.gold(TRACKS.name).name),
            play_counts_df,
            TRACKS.key,
        )
        .groupBy(ARTISTS.key)
        .agg(count("*").alias("tracks"), F.sum("count").alias("play_records"))
    )
    return lookup_join(
        new_session.table(reopened_lake.gold(ARTISTS.name).name),
        artist_counts_df,
        ARTISTS.key,
    ).select(
        ARTISTS.key,
        "artist_name",
        "genre",
        *(zeroifnull(name).alias(name) for name in ("tracks", "play_records")),
    )
