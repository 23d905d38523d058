"""Replay bronze ingestion against a snapshot of the source as of each delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace

from playlake.lakehouse import Lakehouse
from playlake.plans import ingest
from playlake.replays.reports import create_report_df
from playlake.sinks.bronze import extract_name_column, read_bronze
from playlake.sources.deliveries import list_load_numbers, source_as_of_load
from playlake.tables import (
    DATES,
    LOAD_COLUMN,
    PLAYS,
    STAR_TABLES,
    TRACKS,
    USERS,
    SourceTable,
)

BACKFILL_FROM = "2025-02-10 00:00:00"


def replay_ingestion(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse,
    tables: Sequence[SourceTable],
    overlap_hours: float = 0,
) -> list[tuple[int, ingest.TableIngestResult]]:
    """Ingest the tables once per delivery and return (load number, table result) pairs."""
    archives = {table.name: table.read(spark, data_dir) for table in tables}
    specs = [
        ingest.IngestSpec.of(table, overlap_hours=overlap_hours) for table in tables
    ]
    return [
        (load_no, result)
        for load_no in list_load_numbers(*archives.values())
        for result in ingest.ingest_tables(
            spark, source_as_of_load(archives, load_no), lake, specs
        )
    ]


def ingest_final_state(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse,
    table: SourceTable,
    from_date: str | None = None,
) -> ingest.TableIngestResult:
    """Ingest the table from the source snapshot as of the last delivery."""
    source = source_as_of_load({table.name: table.read(spark, data_dir)})
    return ingest.ingest_table(
        spark, source, lake, ingest.IngestSpec.of(table, from_date=from_date)
    )


def ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user changes ingested into bronze: those newer than all previously delivered rows."""
    lake = Lakehouse.temporary(spark)
    replay_ingestion(spark, data_dir, lake, [USERS])
    return read_bronze(spark, lake, USERS.name, USERS.read(spark, data_dir).schema)


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingested row count and resulting high-water mark for each star schema table and run."""
    results = replay_ingestion(spark, data_dir, Lakehouse.temporary(spark), STAR_TABLES)
    report_rows = [
        (result.table, load_no, result.rows, result.mark) for load_no, result in results
    ]
    report_df = create_report_df(
        spark,
        report_rows,
        "table_name string, load_no int, rows_landed bigint, mark string",
    )
    # Treat a date-only high-water mark as midnight UTC on that date.
    normalized_mark = regexp_replace("mark", r"^([0-9-]+)$", "$1T00:00:00Z")
    return report_df.withColumn("mark", normalized_mark.cast("timestamp"))


def ingest_backfill(
    spark: SparkSession, data_dir: str, from_date: str = BACKFILL_FROM
) -> DataFrame:
    """Count the copies of each play record written to bronze by regular runs and by a backfill."""
    lake = Lakehouse.temporary(spark)
    replay_ingestion(spark, data_dir, lake, [PLAYS])
    backfill_result = ingest_final_state(spark, data_dir, lake, PLAYS, from_date)
    is_backfilled = extract_name_column().eqNullSafe(backfill_result.extract)
    return (
        read_bronze(spark, lake, PLAYS.name, PLAYS.read(spark, data_dir).schema)
        .select(
            PLAYS.key,
            LOAD_COLUMN,
            PLAYS.time,
            "listen_duration",
            is_backfilled.alias("backfilled"),
        )
        .groupBy(PLAYS.key, LOAD_COLUMN, PLAYS.time, "listen_duration")
        .agg(
            count_if(~col("backfilled")).alias("regular_copies"),
            count_if("backfilled").alias("backfill_copies"),
        )
    )


def ingest_with_overlap(
    spark: SparkSession, data_dir: str, overlap_hours: float = 72
) -> DataFrame:
    """Return the distinct play records ingested with an overlap window (three days by default)."""
    lake = Lakehouse.temporary(spark)
    replay_ingestion(spark, data_dir, lake, [PLAYS], overlap_hours)
    return read_bronze(
        spark, lake, PLAYS.name, PLAYS.read(spark, data_dir).schema
    ).distinct()


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze tracks after an initial full extract of all rows with a non-null CDC timestamp."""
    lake = Lakehouse.temporary(spark)
    ingest_final_state(spark, data_dir, lake, TRACKS)
    return read_bronze(spark, lake, TRACKS.name, TRACKS.read(spark, data_dir).schema)


def bronze_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date dimension's extracts after one run per delivery and a final no-op run.

    Runs with no new rows do not create an extract.
    """
    lake = Lakehouse.temporary(spark)
    replay_ingestion(spark, data_dir, lake, [DATES])
    ingest_final_state(spark, data_dir, lake, DATES)
    return (
        read_bronze(spark, lake, DATES.name, DATES.read(spark, data_dir).schema)
        .groupBy(extract_name_column().alias("extract"))
        .agg(
            F.max(LOAD_COLUMN).alias(LOAD_COLUMN),
            count("*").alias("rows_landed"),
            F.max(DATES.time).alias("newest_date"),
        )
        .drop("extract")
    )
