"""Silver layer: stream each bronze folder into an append-only table, applying its cleaning recipe."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from playlake.concurrency import run_concurrently
from playlake.files import JobState
from playlake.functions.measures import duration_class
from playlake.functions.text import hyphens_to_spaces
from playlake.functions.time import DEFAULT_TIME_PATTERN
from playlake.lakehouse import Lakehouse
from playlake.operators.columns import change_case, drop_columns
from playlake.operators.dedup import deduplicate
from playlake.operators.rescue import RESCUED_DATA_COLUMN
from playlake.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from playlake.sinks.bronze import list_bronze_tables
from playlake.sources.evolving_folder import EvolvingFolderReader
from playlake.streaming.dedup import DEDUP_SETTINGS, DEFAULT_LATENESS, has_hot_key
from playlake.streaming.runner import append_to_table
from playlake.tables import ARTISTS, DATES, PLAYS, TRACKS, USERS, SourceTable

logger = logging.getLogger(__name__)

_WRITTEN, _RESCUED_ROWS = "written", "rescued"


@dataclass(frozen=True)
class Recipe:
    """How one table is cleaned. Per key, a stream keeps the first arrival and a batch the latest row.

    A stream's first run fixes its number of state stores for good, and every run writes a file for each.
    It is `state_partitions`, or else `state_share` of the session's shuffle partitions, which suit the largest table.
    """

    keys: Sequence[str]
    time: str
    tie_break: Sequence[str] = ()
    upper_case: Sequence[str] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None
    time_pattern: str = DEFAULT_TIME_PATTERN
    lateness: str | None = DEFAULT_LATENESS
    state_partitions: int | None = None
    state_share: float = 1.0

    @classmethod
    def of(cls, table: SourceTable, **options) -> "Recipe":
        return cls(table.keys, table.time, (table.tie_break,), **options)

    def keeping_updates(self) -> "Recipe":
        """Return a copy that deduplicates on key, time and tie-breaker columns, so every version reaches gold."""
        return replace(self, keys=(*self.keys, self.time, *self.tie_break))

    def state_stores(self, spark: SparkSession) -> int:
        return self.state_partitions or math.ceil(
            self.state_share * get_shuffle_partitions(spark)
        )

    def __call__(self, rows: DataFrame, thin_repeats: bool = True) -> DataFrame:
        deduplicated_df = deduplicate(
            drop_columns(rows, [RESCUED_DATA_COLUMN]),
            self.keys,
            self.time,
            tie_break=self.tie_break,
            time_pattern=self.time_pattern,
            lateness=self.lateness,
            thin_repeats=thin_repeats,
        )
        return change_case(
            self.derive(deduplicated_df) if self.derive else deduplicated_df,
            self.upper_case,
        )


def describe_tracks(tracks: DataFrame) -> DataFrame:
    """Replace hyphens in track names with spaces and add the duration category."""
    return tracks.withColumns(
        {
            "track_name": hyphens_to_spaces("track_name"),
            "durationFlag": duration_class(col("duration_sec")),
        }
    )


RECIPES = {
    USERS.name: Recipe.of(USERS, upper_case=("user_name",), state_share=0.1),
    DATES.name: Recipe.of(DATES, upper_case=("day",), state_partitions=1),
    ARTISTS.name: Recipe.of(ARTISTS, upper_case=("country",), state_share=0.02),
    TRACKS.name: Recipe.of(
        TRACKS, upper_case=("album_name",), derive=describe_tracks, state_share=0.05
    ),
    PLAYS.name: Recipe.of(PLAYS, upper_case=("device_type",)),
}
VERSION_RECIPES = {name: recipe.keeping_updates() for name, recipe in RECIPES.items()}


@dataclass(frozen=True)
class RefineResult:
    """Row counts for one table's silver run. Late rows with the same key may be counted only once in `late_rows`.

    `rescued_rows` counts input rows with a value that does not match the stored type. Recipes discard those values.
    """

    table: str
    rows_read: int
    rows_written: int
    late_rows: int
    rescued_rows: int


def bronze_reader(
    spark: SparkSession, lake: Lakehouse, name: str, declared: StructType | None = None
) -> EvolvingFolderReader:
    """Create a reader for the table's bronze folder, storing its schema alongside the silver table."""
    return EvolvingFolderReader(
        spark,
        lake.bronze(name),
        JobState(spark, f"{lake.silver(name).folder}/schema"),
        declared,
    )


def refine_table(
    spark: SparkSession,
    lake: Lakehouse,
    name: str,
    recipe: Callable[[DataFrame], DataFrame] | None = None,
    declared: StructType | None = None,
    file_format: str | None = None,
) -> RefineResult:
    """Append the table's new bronze files to silver. Without a recipe, rows pass through unchanged.

    `declared` sets the initial stored schema. If omitted, the schema is inferred from the first files.
    """

    def append_to_silver(stream_df: DataFrame, pending_df: DataFrame) -> list:
        refined_df = stream_df.observe(_RESCUED_ROWS, count(RESCUED_DATA_COLUMN))
        settings = dict(DEDUP_SETTINGS)
        if isinstance(recipe, Recipe):
            settings[SHUFFLE_PARTITIONS] = str(
                num_state_stores := recipe.state_stores(spark)
            )
            refined_df = recipe(
                refined_df,
                thin_repeats=num_state_stores > 1
                and has_hot_key(pending_df, recipe.keys),
            )
        elif recipe:
            refined_df = recipe(refined_df)
        return append_to_table(
            refined_df.observe(_WRITTEN, count("*")),
            lake.silver(name),
            settings,
            file_format,
        )

    batches = [
        batch
        for run in bronze_reader(spark, lake, name, declared).drain(append_to_silver)
        for batch in run
    ]
    result = RefineResult(
        table=name,
        rows_read=sum(batch.numInputRows for batch in batches),
        rows_written=sum(
            batch.observedMetrics.get(_WRITTEN, [0])[0] for batch in batches
        ),
        late_rows=sum(
            state.numRowsDroppedByWatermark
            for batch in batches
            for state in batch.stateOperators
        ),
        rescued_rows=sum(
            batch.observedMetrics.get(_RESCUED_ROWS, [0])[0] for batch in batches
        ),
    )
    logger.log(
        logging.WARNING if recipe and result.rescued_rows else logging.INFO,
        "%s",
        result,
    )
    return result


def refine_tables(
    spark: SparkSession,
    lake: Lakehouse,
    recipes: Mapping[str, Callable[[DataFrame], DataFrame]] = RECIPES,
    file_format: str | None = None,
) -> list[RefineResult]:
    """Refine all bronze tables concurrently. Each table resumes independently from its own checkpoint."""

    def refine(name: str) -> RefineResult:
        return refine_table(
            spark, lake, name, recipes.get(name), file_format=file_format
        )

    return run_concurrently(spark, refine, list_bronze_tables(spark, lake))
