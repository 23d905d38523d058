"""Replay the silver jobs by adding archived deliveries to bronze one at a time."""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from playlake.lakehouse import Lakehouse
from playlake.plans.silver import (
    RECIPES,
    Recipe,
    bronze_reader,
    refine_table,
    refine_tables,
)
from playlake.replays.reports import create_report_df
from playlake.sinks.bronze import read_bronze
from playlake.sources.deliveries import replay_deliveries
from playlake.sources.marks import raised_mark, store_mark
from playlake.streaming.runner import for_each_batch
from playlake.tables import (
    APP_SESSIONS,
    ARTISTS,
    DATES,
    LOAD_COLUMN,
    PLAYLISTS,
    PLAYS,
    STAR_TABLES,
    TRACKS,
    USERS,
    SourceTable,
)

# The playlist schema before the source changed `slot` and `added_on` to strings.
PLAYLIST_SCHEMA = (
    "playlist_id bigint, track_id bigint, user_id bigint, slot int, added_on date, remark string,"
    " updated_at timestamp, load_no int"
)


def replay_refinement(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    recipe: Recipe | None,
    schema: StructType | None = None,
) -> DataFrame:
    """Refine the table once per delivery and return its silver table."""
    lake = Lakehouse.temporary(spark)
    archive_df = table.read(spark, data_dir)
    for _ in replay_deliveries(spark, {lake.bronze(table.name): archive_df}):
        refine_table(spark, lake, table.name, recipe, schema)
    return spark.table(lake.silver(table.name).name)


def silver_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first on-time record for each user, with the user name uppercased."""
    return replay_refinement(spark, data_dir, USERS, RECIPES[USERS.name])


def silver_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first on-time record for each date, with the weekday uppercased."""
    return replay_refinement(spark, data_dir, DATES, RECIPES[DATES.name])


def silver_dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first on-time record for each artist, with the country uppercased."""
    return replay_refinement(spark, data_dir, ARTISTS, RECIPES[ARTISTS.name])


def silver_dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first on-time record for each track, with normalized names and a duration category."""
    return replay_refinement(spark, data_dir, TRACKS, RECIPES[TRACKS.name])


def silver_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first on-time record for each play, with the device type uppercased."""
    return replay_refinement(spark, data_dir, PLAYS, RECIPES[PLAYS.name])


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first on-time record for each (playlist, track) pair."""
    return replay_refinement(spark, data_dir, PLAYLISTS, Recipe.of(PLAYLISTS))


def stream_dedup_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays by key and event time, keeping corrections with a new timestamp and dropping late rows."""
    return replay_refinement(
        spark, data_dir, PLAYS, Recipe([PLAYS.key, PLAYS.time], PLAYS.time)
    )


def event_time_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per app session, using a three-day watermark on the string column `started_at`."""
    return replay_refinement(
        spark,
        data_dir,
        APP_SESSIONS,
        Recipe(APP_SESSIONS.keys, "started_at", lateness="3 days"),
    )


def event_time_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first on-time record per app session, using `ended_ms` (epoch milliseconds) as the event time."""
    return replay_refinement(
        spark, data_dir, APP_SESSIONS, Recipe(APP_SESSIONS.keys, "ended_ms")
    )


def file_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows streamed from the bronze artists folder, processing each file exactly once."""
    return replay_refinement(spark, data_dir, ARTISTS, None)


def rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playlist entries in their original schema, with incompatible values in the rescued data column."""
    return replay_refinement(
        spark, data_dir, PLAYLISTS, None, StructType.fromDDL(PLAYLIST_SCHEMA)
    )


def silver_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver app sessions, loaded exactly once without a recipe.

    Simulates onboarding a new folder, including an interrupted run, its retry and a final run with no new data.
    """
    lake = Lakehouse.temporary(spark)
    name = APP_SESSIONS.name
    for run_index, _ in enumerate(
        replay_deliveries(
            spark, {lake.bronze(name): APP_SESSIONS.read(spark, data_dir)}
        )
    ):
        if run_index == 0:
            _simulate_interrupted_run(spark, lake, name)
        refine_table(spark, lake, name)
    refine_table(spark, lake, name)
    return spark.table(lake.silver(name).name)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows read and written per restart of the app session stream. Each processes only the new delivery."""
    lake = Lakehouse.temporary(spark)
    name = APP_SESSIONS.name
    report_rows = []
    for load_no in replay_deliveries(
        spark, {lake.bronze(name): APP_SESSIONS.read(spark, data_dir)}
    ):
        result = refine_table(spark, lake, name)
        report_rows.append((load_no, result.rows_read, result.rows_written))
    return create_report_df(
        spark, report_rows, "load_no int, rows_read bigint, rows_written bigint"
    ).dropna()


def silver_tables(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Refine all discovered bronze tables and report bronze and silver row counts per table and delivery."""
    lake = lake or Lakehouse.temporary(spark)
    archives = {
        table.name: table.read(spark, data_dir)
        for table in (*STAR_TABLES, APP_SESSIONS, PLAYLISTS)
    }
    users_df = archives[USERS.name]
    store_mark(
        spark,
        lake.mark_file(USERS.name),
        users_df.agg(raised_mark(users_df, USERS.time)).first()[0],
    )
    deliveries = replay_deliveries(
        spark, {lake.bronze(name): archive_df for name, archive_df in archives.items()}
    )
    discovered_tables = {
        result.table for _ in deliveries for result in refine_tables(spark, lake)
    }
    layer_dfs = (
        df.select(
            lit(name).alias("table_name"),
            LOAD_COLUMN,
            lit(is_silver).alias("is_silver"),
        )
        for name in sorted(discovered_tables)
        for is_silver, df in (
            (
                False,
                read_bronze(
                    spark, lake, name, bronze_reader(spark, lake, name).stored_schema()
                ),
            ),
            (True, spark.table(lake.silver(name).name)),
        )
    )
    return (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("table_name", LOAD_COLUMN)
        .agg(
            col("table_name").isin(*RECIPES).alias("has_recipe"),
            count_if(~col("is_silver")).alias("rows_read"),
            count_if("is_silver").alias("rows_written"),
        )
    )


def _simulate_interrupted_run(spark: SparkSession, lake: Lakehouse, name: str) -> None:
    """Simulate a crash that leaves the pending files recorded in the checkpoint but the batch uncommitted."""
    checkpoint = lake.silver(name).checkpoint
    error_message = "run stopped on purpose"

    def fail_batch(batch_df: DataFrame, batch_id: int) -> None:
        raise InterruptedError(error_message)

    try:
        bronze_reader(spark, lake, name).drain(
            lambda stream_df, _: for_each_batch(stream_df, checkpoint, fail_batch)
        )
    except StreamingQueryException as error:
        if error_message not in str(error):
            raise
