"""Replay the gold flows by adding archived deliveries to silver one at a time."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from playlake.concurrency import run_concurrently
from playlake.lakehouse import Lakehouse
from playlake.operators.rescue import RESCUED_DATA_COLUMN
from playlake.operators.scd import VALID_FROM, VALID_TO, is_current
from playlake.plans.gold import (
    DATE_FLOW,
    FLOWS,
    PLAY_FLOW,
    TRACK_FLOW,
    USER_FLOW,
    Flow,
    refresh_flow,
    refresh_gold,
)
from playlake.plans.ingest import IngestSpec, ingest_table
from playlake.plans.maintenance import maintain
from playlake.plans.silver import refine_table
from playlake.replays.reports import create_report_df
from playlake.sinks import catalog
from playlake.sinks.keyed_table import ScdTable
from playlake.sources.deliveries import (
    replay_deliveries,
    list_load_numbers,
    source_as_of_load,
)
from playlake.tables import (
    ARTISTS,
    LOAD_COLUMN,
    PLAY_FEED,
    PLAYLISTS,
    PLAYS,
    read_table,
)

ARTIST_RULES = {"has_name": "trim(artist_name) <> ''", "has_genre": "genre IS NOT NULL"}

# If both flows supply the same record, "regular" wins the tie-break because it sorts after "backfill".
_NAMED_FLOW_OPTIONS = {
    "versioning": replace(PLAYS.versioning, tie_break=(LOAD_COLUMN, "flow_name")),
    "name_column": "flow_name",
}
REGULAR_FLOW = replace(
    PLAY_FLOW, source="ingested_plays", name="regular", **_NAMED_FLOW_OPTIONS
)
BACKFILL_FLOW = replace(PLAY_FLOW, name="backfill", once=True, **_NAMED_FLOW_OPTIONS)

FEED_FLOWS = tuple(
    Flow(
        PLAY_FEED.name,
        target,
        PLAY_FEED.versioning,
        scd_type,
        deletes="operation = 'delete'",
    )
    for target, scd_type in (("history", 2), ("latest", 1))
)


def deliver_to_silver(
    spark: SparkSession, data_dir: str, lake: Lakehouse, table_names: Sequence[str]
) -> Iterator[int | None]:
    """Append archived deliveries to the given silver tables one at a time, yielding each load number."""
    archives = {name: read_table(spark, data_dir, name) for name in table_names}
    for name, archive_df in archives.items():
        catalog.register(spark, lake.silver(name), archive_df.schema)
    return replay_deliveries(
        spark,
        {lake.silver(name).data: archive_df for name, archive_df in archives.items()},
    )


def replay_flow(spark: SparkSession, data_dir: str, flow: Flow) -> DataFrame:
    """Refresh the flow once per delivery and return its gold table."""
    lake = Lakehouse.temporary(spark)
    for _ in deliver_to_silver(spark, data_dir, lake, [flow.source]):
        refresh_flow(spark, lake, flow)
    return spark.table(lake.gold(flow.target).name)


def gold_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 user dimension, excluding changes with a null `user_id`."""
    return replay_flow(spark, data_dir, USER_FLOW)


def gold_dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 track dimension."""
    return replay_flow(spark, data_dir, TRACK_FLOW)


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 date dimension, which has date-typed validity intervals."""
    return replay_flow(spark, data_dir, DATE_FLOW)


def gold_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each play."""
    return replay_flow(spark, data_dir, PLAY_FLOW)


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 user history, where a device change alone does not create a new version."""
    return replay_flow(
        spark, data_dir, replace(USER_FLOW, untracked=("last_device", LOAD_COLUMN))
    )


def target_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's latest record among those that pass the target expectations."""
    return replay_flow(spark, data_dir, Flow.of(ARTISTS, target_rules=ARTIST_RULES))


def gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all gold flows and report read, rejected, total and current row counts per table and run."""
    lake = Lakehouse.temporary(spark)

    def count_rows(flow: Flow) -> tuple[int, int]:
        is_current_row = is_current() if flow.scd_type == 2 else lit(True)
        return (
            spark.table(lake.gold(flow.target).name)
            .agg(count("*"), count_if(is_current_row))
            .first()
        )

    report_rows = []
    for load_no in deliver_to_silver(
        spark, data_dir, lake, [flow.source for flow in FLOWS]
    ):
        reports = refresh_gold(spark, lake, FLOWS)
        for (target, report), row_counts in zip(
            reports.items(), run_concurrently(spark, count_rows, FLOWS)
        ):
            report_rows.append(
                (target, load_no, report.rows_read, report.rows_rejected, *row_counts)
            )
    schema_ddl = "table_name string, load_no int, rows_read long, rows_rejected long, gold_rows long, current_rows long"
    return create_report_df(spark, report_rows, schema_ddl).dropna()


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert playlist entries into an SCD Type 1 table one delivery at a time and return the final state."""
    entries_df = PLAYLISTS.read(spark, data_dir)
    target = ScdTable(
        spark, Lakehouse.temporary(spark).gold(PLAYLISTS.name), PLAYLISTS.versioning
    )
    target.register(entries_df)
    for load_no in list_load_numbers(entries_df):
        target.merge(entries_df.filter(col(LOAD_COLUMN) == load_no))
    return target.read()


def gold_backfill_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-time backfill alongside the regular flow and return the gold plays, tagged by flow name.

    The regular flow receives the rows ingested above the high-water mark. The backfill flow is added at the
    second-to-last delivery and reads all delivered rows, recovering those that ingestion missed up to that point.
    """
    lake = Lakehouse.temporary(spark)
    archive_df = PLAYS.read(spark, data_dir)
    spec = replace(IngestSpec.of(PLAYS), table=REGULAR_FLOW.source)
    backfill_loads = list_load_numbers(archive_df)[-2:]
    for load_no in deliver_to_silver(spark, data_dir, lake, [BACKFILL_FLOW.source]):
        ingest_table(
            spark, source_as_of_load({spec.table: archive_df}, load_no), lake, spec
        )
        refine_table(
            spark,
            lake,
            spec.table,
            lambda df: df.drop(RESCUED_DATA_COLUMN),
            archive_df.schema,
        )
        refresh_gold(
            spark,
            lake,
            (
                [REGULAR_FLOW, BACKFILL_FLOW]
                if load_no in backfill_loads
                else [REGULAR_FLOW]
            ),
        )
    refresh_gold(spark, lake, [REGULAR_FLOW, BACKFILL_FLOW])
    return spark.table(lake.gold(PLAYS.name).name)


def gold_apply_deletes(
    spark: SparkSession, data_dir: str, deliveries_per_run: int = 14
) -> DataFrame:
    """Apply the play change feed, including deletes, to SCD Type 1 and Type 2 tables and return their union."""
    lake = Lakehouse.temporary(spark)
    for delivery_index, _ in enumerate(
        deliver_to_silver(spark, data_dir, lake, [PLAY_FEED.name])
    ):
        if delivery_index % deliveries_per_run == 0:
            refresh_gold(spark, lake, FEED_FLOWS)
    refresh_gold(spark, lake, FEED_FLOWS)
    scd2_df, scd1_df = (
        spark.table(lake.gold(f.target).name).withColumn("target", lit(f.target))
        for f in FEED_FLOWS
    )
    combined_df = scd2_df.unionByName(
        scd1_df.withColumn(VALID_FROM, col(PLAY_FEED.time)), allowMissingColumns=True
    )
    value_columns = "user_id", "track_id", "listen_duration", "device_type"
    return combined_df.select(
        "target", PLAY_FEED.key, *value_columns, LOAD_COLUMN, VALID_FROM, VALID_TO
    )


def gold_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visible and stored row counts, compacting plays and users after every second merge and the last one."""
    lake = Lakehouse.temporary(spark)

    def replay_merges(flow: Flow) -> list[tuple]:
        archive_df = read_table(spark, data_dir, flow.source)
        target = flow.target_in(spark, lake)
        rows = []
        load_numbers = list_load_numbers(archive_df)
        for merge_count, load_no in enumerate(load_numbers, 1):
            target.merge(archive_df.filter(col(LOAD_COLUMN) == load_no))
            if merge_count % 2 == 0 or merge_count == len(load_numbers):
                result = maintain(spark, lake, flow.target)
                visible_counts = (
                    target.read()
                    .agg(count("*"), count_if(col(LOAD_COLUMN) == load_no))
                    .first()
                )
                rows.append(
                    (
                        flow.target,
                        load_no,
                        *visible_counts,
                        result.before.rows,
                        result.after.rows,
                    )
                )
        return rows

    schema_ddl = "table_name string, load_no int, gold_rows long, newest_rows long"
    report_rows = [
        row
        for rows in run_concurrently(spark, replay_merges, (PLAY_FLOW, USER_FLOW))
        for row in rows
    ]
    return create_report_df(
        spark,
        report_rows,
        f"{schema_ddl}, stored_rows_before long, stored_rows_after long",
    )
