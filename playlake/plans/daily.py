"""The daily pipeline from source through bronze, silver and gold, and a star schema query over its output."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, unix_seconds, when

from playlake.functions.time import SECONDS_PER_HOUR
from playlake.lakehouse import Lakehouse
from playlake.operators.expectations import QualityReport
from playlake.operators.scd import is_current
from playlake.operators.spec_join import JoinEntry, join_by_spec
from playlake.plans.gold import FLOWS, Flow, refresh_gold
from playlake.plans.ingest import IngestSpec, TableIngestResult, ingest_tables
from playlake.plans.screening import check_delivery_anomalies
from playlake.plans.silver import (
    VERSION_RECIPES,
    Recipe,
    RefineResult,
    refine_table,
    refine_tables,
)
from playlake.sources.base import Source
from playlake.tables import DATES, PLAYS, STAR_TABLES, TRACKS, USERS

# Silver's initial cutoff is the Unix epoch, so there is no need to ingest older rows.
DAILY_SPECS = tuple(
    IngestSpec.of(table, initial_mark="1970-01-01") for table in STAR_TABLES
)

CURRENT_STAR_SPEC = (
    JoinEntry(
        PLAYS.name, "play", "play.stream_id, play.listen_duration, play.device_type"
    ),
    JoinEntry(
        USERS.name,
        "listener",
        "listener.user_id, listener.user_name",
        "play.user_id = listener.user_id",
    ),
    JoinEntry(
        TRACKS.name,
        "track",
        "track.track_id, track.track_name",
        "play.track_id = track.track_id",
    ),
    JoinEntry(
        DATES.name,
        "calendar",
        "calendar.day, listener.user_versions",
        "play.date_key = calendar.date_key",
    ),
)


@dataclass(frozen=True)
class DailyReport:
    """Per-layer results of one pipeline run."""

    bronze: Sequence[TableIngestResult]
    silver: Sequence[RefineResult]
    gold: Mapping[str, QualityReport]


def run_daily(
    spark: SparkSession,
    source: Source,
    lake: Lakehouse,
    specs: Sequence[IngestSpec] = DAILY_SPECS,
    recipes: Mapping[str, Callable[[DataFrame], DataFrame]] = VERSION_RECIPES,
    flows: Sequence[Flow] = FLOWS,
    screened: Sequence[str] = (),
    silver_format: str | None = None,
) -> DailyReport:
    """Incrementally load new data through all three layers. Safe to rerun after a failure in any layer.

    An anomalous delivery to a `screened` silver table aborts the run before gold (see `check_delivery_anomalies`).
    """
    for spec in specs:
        _validate_lateness_covers_overlap(spark, spec, recipes.get(spec.table))
    bronze_results = ingest_tables(spark, source, lake, specs)
    silver_results = refine_tables(spark, lake, recipes, silver_format)
    for spec in specs:
        # If no rows have ever been ingested, create an empty table from the source schema.
        if not spark.catalog.tableExists(lake.silver(spec.table).name):
            source_schema = source.changed_rows(
                spec.schema, spec.table, spec.cdc_col, None
            ).schema
            refine_table(
                spark,
                lake,
                spec.table,
                recipes.get(spec.table),
                source_schema,
                silver_format,
            )
    check_delivery_anomalies(spark, lake, screened)
    return DailyReport(bronze_results, silver_results, refresh_gold(spark, lake, flows))


def _validate_lateness_covers_overlap(
    spark: SparkSession, spec: IngestSpec, recipe: Callable | None
) -> None:
    """Raise if bronze's overlap exceeds silver's allowed lateness, since silver would drop the recovered late rows."""
    if (
        spec.overlap_hours
        and isinstance(recipe, Recipe)
        and recipe.lateness is not None
    ):
        lateness_seconds = unix_seconds(
            timestamp_seconds(lit(0)) + lit(recipe.lateness).cast("interval")
        )
        if (
            spark.range(1).select(lateness_seconds).first()[0]
            < spec.overlap_hours * SECONDS_PER_HOUR
        ):
            raise ValueError(
                f"the overlap of {spec.table} is longer than its lateness of {recipe.lateness}"
            )


def read_current_star(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Join each gold play to its current user, track and date records, including the user's version count."""
    gold_tables = {
        flow.target: spark.table(lake.gold(flow.target).name) for flow in FLOWS
    }
    current_name = F.max(when(is_current(), col("user_name"))).alias("user_name")
    tables = {
        PLAYS.name: gold_tables[PLAYS.name],
        USERS.name: gold_tables[USERS.name]
        .groupBy(USERS.key)
        .agg(current_name, count("*").alias("user_versions")),
        TRACKS.name: gold_tables[TRACKS.name].filter(is_current()),
        DATES.name: gold_tables[DATES.name].filter(is_current()),
    }
    return join_by_spec(CURRENT_STAR_SPEC, tables.get)
