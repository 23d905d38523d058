"""Audits of sequence conflicts, referential integrity and per-load changes in the star schema."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, struct, when

from playlake.functions.time import event_time
from playlake.tables import (
    ARTISTS,
    DATES,
    LOAD_COLUMN,
    PLAYS,
    STAR_TABLES,
    TRACKS,
    USERS,
    SourceTable,
)

# The dimensions each table references. A foreign key column has the same name as the dimension's key.
FOREIGN_KEYS = {PLAYS: (USERS, TRACKS, DATES), TRACKS: (ARTISTS,)}


def find_sequence_conflicts(df: DataFrame, table: SourceTable) -> DataFrame:
    """Find (key, sequence value) pairs whose rows have conflicting payloads."""
    payload_cols = [
        name
        for name in df.columns
        if name not in (table.key, table.time, table.tie_break, LOAD_COLUMN)
    ]
    version_keys = col(table.key).alias("key_value"), event_time(df, table.time).alias(
        "sequence_time"
    )
    variants = (
        df.filter(isnotnull(table.key) & isnotnull(table.time))
        .groupBy(*version_keys, *payload_cols)
        .agg(
            count("*").alias("copies"),
            F.min(LOAD_COLUMN).alias("first_load_no"),
            F.max(LOAD_COLUMN).alias("last_load_no"),
        )
    )
    return (
        variants.groupBy(
            lit(table.name).alias("table_name"), "key_value", "sequence_time"
        )
        .agg(
            count("*").alias("variants"),
            F.sum("copies").alias("row_count"),
            F.min("first_load_no").alias("first_load_no"),
            F.max("last_load_no").alias("last_load_no"),
        )
        .filter(col("variants") > 1)
    )


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in the star schema tables that can only be ordered by a tie-breaker."""
    return reduce(
        DataFrame.union,
        (
            find_sequence_conflicts(table.read(spark, data_dir), table)
            for table in STAR_TABLES
        ),
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing or late-arriving dimension rows."""
    join_keys = ["dimension_name", "key_value"]

    def unpivot_keys(
        table: SourceTable, dimensions: tuple[SourceTable, ...]
    ) -> DataFrame:
        key_cols = [
            col(dimension.key).alias(dimension.name) for dimension in dimensions
        ]
        return (
            table.read(spark, data_dir)
            .unpivot(LOAD_COLUMN, key_cols, *join_keys)
            .filter(isnotnull("key_value"))
        )

    referenced_keys = reduce(
        DataFrame.union,
        (unpivot_keys(table, dimensions) for table, dimensions in FOREIGN_KEYS.items()),
    )
    dimension_keys = reduce(
        DataFrame.union,
        (
            unpivot_keys(d, (d,))
            for dimensions in FOREIGN_KEYS.values()
            for d in dimensions
        ),
    )
    arrived_load_no = col("arrived_load_no")
    return (
        referenced_keys.groupBy(*join_keys, LOAD_COLUMN)
        .agg(count("*").alias("uses"))
        .join(
            dimension_keys.groupBy(*join_keys).agg(
                F.min(LOAD_COLUMN).alias("arrived_load_no")
            ),
            join_keys,
            "left",
        )
        .filter(arrived_load_no.isNull() | (arrived_load_no > col(LOAD_COLUMN)))
        .groupBy(
            *join_keys,
            when(arrived_load_no.isNull(), "missing").otherwise("late").alias("status"),
            arrived_load_no
        )
        .agg(
            F.min(LOAD_COLUMN).alias("first_used_load_no"),
            F.sum("uses").alias("orphan_rows"),
        )
    )


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each load's effect on each gold play as insert, update, unchanged or stale.

    A play has at most one version per load, so after deduplication its window has at most one row per load.
    """
    plays = PLAYS.read(spark, data_dir).filter(isnotnull(PLAYS.time)).distinct()
    incoming = struct(*(name for name in plays.columns if name != LOAD_COLUMN))
    prior_loads = (
        Window.partitionBy(PLAYS.key)
        .orderBy(LOAD_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    existing = col("standing")
    is_stale = col(PLAYS.time) < existing[PLAYS.time]
    change_type = (
        when(existing.isNull(), "insert")
        .when(is_stale, "stale")
        .when(existing == incoming, "unchanged")
    )
    return plays.withColumn(
        "standing", max_by(incoming, struct(PLAYS.time, LOAD_COLUMN)).over(prior_loads)
    ).select(
        PLAYS.key,
        LOAD_COLUMN,
        change_type.otherwise("update").alias("change_type"),
        existing["listen_duration"].alias("old_duration"),
        when(is_stale, existing["listen_duration"])
        .otherwise(col("listen_duration"))
        .alias("new_duration"),
    )
