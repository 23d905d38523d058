"""Audits of the data dropped by watermarks, lateness thresholds and keep-first deduplication."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from playlake.functions.time import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    event_time,
    micros_between,
    utc_date,
)
from playlake.scratch import materialize
from playlake.tables import LOAD_COLUMN, PLAYS, STAR_TABLES, TRACKS, SourceTable

CANDIDATE_LATENESS_HOURS = (0, 1, 6, 24, 72, 168, 336)


def normalize_arrivals(
    df: DataFrame, table: SourceTable, *extra_cols: str
) -> DataFrame:
    """Project a table onto a common schema: table_name, key_value, time and load_no, plus `extra_cols`."""
    table_name = lit(table.name).alias("table_name")
    key = col(table.key).alias("key_value")
    return df.select(
        table_name,
        key,
        event_time(df, table.time).alias("time"),
        LOAD_COLUMN,
        *extra_cols,
    )


def with_watermark(df: DataFrame) -> DataFrame:
    """Add the watermark at load time (`mark`) and whether an incremental run ingests the row (`lands`).

    Expects the output of `normalize_arrivals`. There is only one watermark per table and load;
    materializing them lets the planner see how small that side of the join is.
    """
    prior_loads = (
        Window.partitionBy("table_name")
        .orderBy(LOAD_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_event_times = df.groupBy("table_name", LOAD_COLUMN).agg(
        F.max("time").alias("newest")
    )
    watermarks = materialize(
        max_event_times.select(
            "table_name", LOAD_COLUMN, F.max("newest").over(prior_loads).alias("mark")
        )
    )
    is_ingested = isnotnull("time") & (isnull("mark") | (col("time") > col("mark")))
    return df.join(watermarks, ["table_name", LOAD_COLUMN]).withColumn(
        "lands", is_ingested
    )


def ingest_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that incremental ingestion skips per table and load, with their earliest event time.

    `lost_keys` counts the keys in the load for which no row is ever ingested.
    """
    arrivals = reduce(
        DataFrame.union,
        (
            normalize_arrivals(table.read(spark, data_dir), table)
            for table in STAR_TABLES
        ),
    )
    time, watermark = col("time"), col("mark")
    metric_conditions = {
        "source_rows": lit(True),
        "null_time": time.isNull(),
        "on_mark": time == watermark,
        "below_mark": time < watermark,
    }
    key_metrics = (
        with_watermark(arrivals)
        .groupBy("table_name", "key_value", LOAD_COLUMN, "mark")
        .agg(
            *(
                count_if(condition).alias(metric)
                for metric, condition in metric_conditions.items()
            ),
            F.min(when(time <= watermark, time)).alias("earliest_missed"),
            bool_or("lands").alias("lands"),
        )
        .withColumn(
            "ever_lands",
            bool_or("lands").over(Window.partitionBy("table_name", "key_value")),
        )
    )
    return key_metrics.groupBy("table_name", LOAD_COLUMN, "mark").agg(
        *(F.sum(metric).alias(metric) for metric in metric_conditions),
        F.min("earliest_missed").alias("earliest_missed"),
        count_if(isnotnull("key_value") & ~col("ever_lands")).alias("lost_keys"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play record counts across layers, and listening time between source and gold."""
    arrivals = with_watermark(
        normalize_arrivals(PLAYS.read(spark, data_dir), PLAYS, "listen_duration")
    )
    # Ingested rows with the same play key and event time came in one load, so they are duplicates with the same duration.
    versions = arrivals.groupBy("key_value", "time").agg(
        count("*").alias("source_rows"),
        count_if("lands").alias("bronze_rows"),
        F.sum("listen_duration").alias("source_seconds"),
        F.max(when(col("lands"), col("listen_duration"))).alias("landed_seconds"),
    )
    in_silver = col("bronze_rows") > 0
    latest_ingested_time = F.max(when(in_silver, col("time"))).over(
        Window.partitionBy("key_value")
    )
    return (
        versions.withColumn("in_gold", col("time") == latest_ingested_time)
        .groupBy(utc_date("time").alias("play_date"))
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("bronze_rows").alias("bronze_rows"),
            count_if(in_silver).alias("silver_rows"),
            count_if("in_gold").alias("gold_rows"),
            zeroifnull(F.sum("source_seconds")).alias("source_seconds"),
            zeroifnull(F.sum(when(col("in_gold"), col("landed_seconds")))).alias(
                "gold_seconds"
            ),
        )
    )


def lateness_profile(
    spark: SparkSession,
    data_dir: str,
    thresholds_hours: Sequence[int] = CANDIDATE_LATENESS_HOURS,
) -> DataFrame:
    """Count the records dropped and the plays lost entirely at each candidate lateness threshold."""
    thresholds_micros = {
        hours: hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
        for hours in thresholds_hours
    }
    lateness_micros = micros_between("time", "mark")
    play_metrics = (
        with_watermark(normalize_arrivals(PLAYS.read(spark, data_dir), PLAYS))
        .groupBy("key_value")
        .agg(
            count("*").alias("records"),
            *(
                count_if(lateness_micros >= threshold).alias(f"late_{hours}")
                for hours, threshold in thresholds_micros.items()
            ),
        )
    )
    threshold_metrics = (
        struct(
            lit(hours).alias("delay_hours"),
            zeroifnull(F.sum(f"late_{hours}")).alias("late_rows"),
            (F.sum(f"late_{hours}") / F.sum("records")).alias("late_share"),
            count_if(col(f"late_{hours}") == col("records")).alias("lost_plays"),
        )
        for hours in thresholds_micros
    )
    return play_metrics.agg(array(*threshold_metrics).alias("limits")).select(
        inline("limits")
    )


def silver_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose first loaded record differs from their latest version, and list the stale columns."""
    tracks = TRACKS.read(spark, data_dir)
    first_and_latest = tracks.groupBy(TRACKS.key).agg(
        min_by(struct(*tracks.columns), LOAD_COLUMN).alias("kept"),
        max_by(struct(*tracks.columns), struct(*TRACKS.versioning.order)).alias(
            "latest"
        ),
    )
    first, latest = col("kept"), col("latest")
    compare_cols = sorted(set(tracks.columns) - {TRACKS.key, *TRACKS.versioning.order})
    stale_cols = (
        when(~first[name].eqNullSafe(latest[name]), name) for name in compare_cols
    )
    return first_and_latest.select(
        TRACKS.key,
        first[LOAD_COLUMN].alias("kept_load_no"),
        latest[LOAD_COLUMN].alias("latest_load_no"),
        first[TRACKS.time].alias("kept_updated_at"),
        latest[TRACKS.time].alias("latest_updated_at"),
        concat_ws(",", *stale_cols).alias("stale_columns"),
    ).filter(col("stale_columns") != "")
