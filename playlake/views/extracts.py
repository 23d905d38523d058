"""Read-only previews of what ingestion would extract from the source."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlake.plans.ingest import IngestSpec
from playlake.sources.marks import newer_than, raised_mark
from playlake.tables import PLAYS, STAR_TABLES, USERS

STORED_HIGH_WATER_MARK = "2025-02-16T23:59:59.999999Z"


def incremental_filter(
    spark: SparkSession, data_dir: str, stored_hwm: str = STORED_HIGH_WATER_MARK
) -> DataFrame:
    """Return the account changes newer than the stored high-water mark."""
    return newer_than(USERS.read(spark, data_dir), USERS.time, stored_hwm)


def backfill_filter(
    spark: SparkSession,
    data_dir: str,
    from_date: str = "2025-02-10",
    stored_hwm: str = STORED_HIGH_WATER_MARK,
) -> DataFrame:
    """Return the plays that a backfill extracts. A non-empty `from_date` overrides the stored high-water mark."""
    return newer_than(
        PLAYS.read(spark, data_dir),
        PLAYS.time,
        IngestSpec.of(PLAYS, from_date=from_date).start(stored_hwm),
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each star schema table's high-water mark after a full load, in its persisted format."""
    sources = ((table, table.read(spark, data_dir)) for table in STAR_TABLES)
    hwm_dfs = (
        df.agg(
            lit(table.name).alias("table_name"),
            raised_mark(df, table.time).alias("cdc"),
        )
        for table, df in sources
    )
    return reduce(DataFrame.union, hwm_dfs)
