"""Batch-built SCD Type 2 dimension histories, with snapshot and audit queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, isnotnull, lit, struct

from playlake.functions.time import instant
from playlake.lakehouse import Lakehouse
from playlake.operators import scd
from playlake.sinks.catalog import publish
from playlake.tables import ARTISTS, TRACKS, USERS

SNAPSHOT_TIMES = ("2025-02-01 00:00:00", "2025-03-01 00:00:00", "2025-04-01 00:00:00")
AUDITED_COLUMNS = ("user_name", "country", "tier", "last_device")


def scd2_history(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 artist history as the gold table `dim_artist` and return it."""
    lake = lake or Lakehouse.of_session(spark)
    return publish(
        scd.history(ARTISTS.read(spark, data_dir), ARTISTS.versioning),
        lake.gold(ARTISTS.name),
    )


def scd2_untracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 track history. A change to `royalty_rate` alone does not create a new version."""
    return scd.history(
        TRACKS.read(spark, data_dir), TRACKS.versioning, untracked=["royalty_rate"]
    )


def current_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the artist history to a temporary lakehouse and query its current versions with plain SQL."""
    lake = Lakehouse.temporary(spark)
    scd2_history(spark, data_dir, lake)
    return spark.sql(
        "SELECT artist_id, artist_name, genre, country, valid_from FROM IDENTIFIER(:name) WHERE valid_to IS NULL",
        {"name": lake.gold(ARTISTS.name).name},
    )


def user_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot_times: Sequence[str] = SNAPSHOT_TIMES,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Publish the gold table `user_history` and return the users as of each of the UTC `snapshot_times`."""
    lake = lake or Lakehouse.of_session(spark)
    attributes = [USERS.key, "user_name", "country", "tier"]
    changes_df = USERS.read(spark, data_dir).select(
        *attributes, *USERS.versioning.order
    )
    return (
        publish(scd.history(changes_df, USERS.versioning), lake.gold("user_history"))
        .withColumn("as_of", explode(array(*map(instant, snapshot_times))))
        .filter(scd.valid_at(col("as_of")))
        .select("as_of", *attributes, scd.VALID_FROM, scd.VALID_TO)
    )


def user_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change to an audited user column, with the old and new values."""
    changes_df = USERS.read(spark, data_dir).select(
        USERS.key, *USERS.versioning.order, *AUDITED_COLUMNS
    )
    timeline, versions_df = scd.build_version_timeline(changes_df, USERS.versioning)
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in AUDITED_COLUMNS
    )
    return (
        timeline.with_neighbours(versions_df, AUDITED_COLUMNS)
        .filter(isnotnull("previous"))
        .select(
            USERS.key, col(USERS.time).alias("changed_at"), inline(array(*comparisons))
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )
