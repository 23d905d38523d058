"""Bronze layer: incrementally ingest source tables using a stored high-water mark.

A regular run never ingests rows that arrive with a CDC value that is null or at or below the high-water mark.
`playlake.audits.ingestion.ingest_missed_rows` audits these missed rows. Use an overlap window to capture
slightly late rows and a backfill to recover older ones.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from playlake import files
from playlake.concurrency import run_concurrently
from playlake.lakehouse import Lakehouse
from playlake.sinks.bronze import land
from playlake.sinks.catalog import utc_timestamp
from playlake.sources.base import Source
from playlake.sources.marks import moved_back, raised_mark, read_mark, store_mark
from playlake.tables import STAR_TABLES, SourceTable

logger = logging.getLogger(__name__)

SOURCE_SCHEMA = "dbo"
# Sentinel `from_date` that extracts with no lower bound.
FULL_HISTORY = "beginning"


@dataclass(frozen=True)
class IngestSpec:
    """Ingestion settings for a source table and its CDC column.

    A non-empty `from_date` triggers a backfill and overrides the stored high-water mark, whether it is
    earlier or later. `initial_mark` is used only when the table has no stored mark.

    For a date or timestamp column, `overlap_hours` starts each run that many hours before the stored mark and
    re-ingests the rows in that window. The table's silver recipe must allow at least as much lateness to retain
    the late arrivals; `run_daily` enforces this.
    """

    schema: str
    table: str
    cdc_col: str
    from_date: str | None = None
    initial_mark: str | None = None
    overlap_hours: float = 0

    @classmethod
    def of(cls, table: SourceTable, **options) -> "IngestSpec":
        return cls(SOURCE_SCHEMA, table.name, table.time, **options)

    def start(self, high_water_mark: str | None) -> str | None:
        """Return the exclusive lower bound for extraction, or None for a full extract."""
        if self.from_date == FULL_HISTORY:
            return None
        return (
            self.from_date
            or moved_back(high_water_mark, self.overlap_hours)
            or self.initial_mark
        )


@dataclass(frozen=True)
class TableIngestResult:
    """Result of ingesting one table. `extract` is the new folder's name, or None if no rows were written."""

    table: str
    rows: int
    mark: str | None
    extract: str | None = None


@dataclass(frozen=True)
class IngestRunResult:
    """Per-table results and errors for an ingestion run."""

    run_id: str
    landings: Sequence[TableIngestResult]
    errors: Mapping[str, Exception]

    @property
    def succeeded(self) -> bool:
        return not self.errors


STAR_SPECS = tuple(map(IngestSpec.of, STAR_TABLES))


def ingest_table(
    spark: SparkSession, source: Source, lake: Lakehouse, spec: IngestSpec
) -> TableIngestResult:
    """Write rows above the table's high-water mark to bronze, then advance the mark.

    The new mark is computed from the rows actually written, so rows arriving at the source in the meantime
    are left for the next run. It is stored last, so an interrupted run can cause duplicates but not data loss.
    """
    previous_mark = read_mark(spark, lake.mark_file(spec.table))
    extract_df = source.changed_rows(
        spec.schema, spec.table, spec.cdc_col, spec.start(previous_mark)
    )
    files.make_folder(spark, lake.bronze(spec.table))
    if extract_df.select(spec.cdc_col).isEmpty():
        return TableIngestResult(spec.table, 0, previous_mark)

    observation = Observation()
    metrics = count("*").alias("rows"), raised_mark(
        extract_df, spec.cdc_col, previous_mark
    ).alias("mark")
    extract_name = land(extract_df.observe(observation, *metrics), lake, spec.table)
    if observation.get["mark"] != previous_mark:
        store_mark(spark, lake.mark_file(spec.table), observation.get["mark"])
    return TableIngestResult(
        spec.table, observation.get["rows"], observation.get["mark"], extract_name
    )


def log_outcome(outcome: IngestRunResult) -> None:
    """Log the result or error for each table in an ingestion run."""
    for result in outcome.landings:
        logger.info(
            "run %s: %s landed %d rows, mark %s",
            outcome.run_id,
            result.table,
            result.rows,
            result.mark,
        )
    for table, error in outcome.errors.items():
        logger.error("run %s: %s failed: %s", outcome.run_id, table, error)


def ingest_tables(
    spark: SparkSession,
    source: Source,
    lake: Lakehouse,
    specs: Sequence[IngestSpec] = STAR_SPECS,
    report: Callable[[IngestRunResult], None] = log_outcome,
) -> list[TableIngestResult]:
    """Ingest tables concurrently and pass the run result to `report`, on both success and failure.

    A failed table does not block the others. Failures are raised after `report` is called.
    """
    if len({spec.table for spec in specs}) < len(specs):
        raise ValueError(
            "each table may be listed only once, because it has one folder and one mark"
        )
    run_id, errors = utc_timestamp(), {}

    def try_ingest(spec: IngestSpec) -> TableIngestResult | None:
        try:
            return ingest_table(spark, source, lake, spec)
        except Exception as error:
            errors[spec.table] = error
            return None

    results = [
        result for result in run_concurrently(spark, try_ingest, specs) if result
    ]
    report(IngestRunResult(run_id, results, errors))
    if errors:
        raise RuntimeError(f"ingestion failed for {sorted(errors)}") from next(
            iter(errors.values())
        )
    return results
