"""Anomaly detection for loads that deviate from a table's load history."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log10,
    log1p,
    percentile,
    posexplode,
    signum,
    sqrt,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from playlake.functions.names import column
from playlake.functions.text import label_or_unknown
from playlake.scratch import materialize
from playlake.tables import (
    ARTISTS,
    DATES,
    LOAD_COLUMN,
    PLAY_FEED,
    PLAYS,
    STAR_TABLES,
    TRACKS,
    USERS,
)

VOLUME = "volume"
NULL_RATE = "null_rate"
VALUE_MIX = "value_mix"

# Columns monitored for distribution drift. Numeric values are bucketed by sign and order of magnitude.
DISTRIBUTION_COLUMNS = {
    USERS.name: ("country", "tier", "last_device"),
    TRACKS.name: ("duration_sec", "is_explicit", "royalty_rate"),
    DATES.name: ("is_holiday",),
    ARTISTS.name: ("genre", "country"),
    PLAYS.name: ("device_type", "listen_duration"),
    PLAY_FEED.name: ("device_type", "operation"),
}

# A load may deviate by its tolerance plus this many standard deviations. Without the tolerance, a large
# load would trigger alerts on differences that are statistically significant but too small to matter.
MAX_STDDEVS = 4
VOLUME_TOLERANCE_FACTOR = 1.5
SHARE_TOLERANCE = {NULL_RATE: 0.02, VALUE_MIX: 0.05}

_IQR_TO_STDDEV_RATIO = 1.349
_SERIES_KEYS = ("table_name", "check", "column_name")


def load_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `detect_load_anomalies` report for the star schema tables."""
    value_counts = (
        compute_value_counts(table.name, table.read(spark, data_dir))
        for table in STAR_TABLES
    )
    return detect_load_anomalies(
        materialize(reduce(DataFrame.union, value_counts)),
        [table.name for table in STAR_TABLES],
    )


def feed_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `detect_load_anomalies` report for the daily change feed of plays."""
    value_counts = compute_value_counts(PLAY_FEED.name, PLAY_FEED.read(spark, data_dir))
    return detect_load_anomalies(materialize(value_counts), [PLAY_FEED.name])


def detect_load_anomalies(value_counts: DataFrame, table_names: list[str]) -> DataFrame:
    """Compare each load with prior loads, using the output of `compute_value_counts`.

    Returns one row per load and check that has a baseline.

    `observed` and `expected` are row counts for VOLUME and null rates for NULL_RATE. For VALUE_MIX they are the
    total variation distance from the baseline distribution and the distance expected from sampling noise alone.
    `score` is the deviation divided by the maximum allowed deviation; `is_alert` is set when it exceeds 1.
    """
    check_results = _detect_volume_anomalies(value_counts, table_names).unionByName(
        _detect_distribution_drift(value_counts), allowMissingColumns=True
    )
    is_alert = (col("score") > 1).alias("is_alert")
    return check_results.select(
        "table_name",
        LOAD_COLUMN,
        "check",
        "column_name",
        "observed",
        "expected",
        "score",
        is_alert,
    )


def compute_value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per load, check and value in a single pass."""

    def to_category(name: str) -> Column:
        value = column(name)
        if isinstance(df.schema[name].dataType, NumericType):
            return concat_ws(
                "e",
                signum(value).cast("int"),
                floor(log10(F.abs(value.cast("double")))),
            )
        return label_or_unknown(value.cast("string"))

    check_specs = [
        (VOLUME, None, lit(None)),
        *(
            (NULL_RATE, name, column(name).isNull())
            for name in df.columns
            if name != LOAD_COLUMN
        ),
        *(
            (VALUE_MIX, name, to_category(name))
            for name in DISTRIBUTION_COLUMNS.get(table_name, ())
            if name in df.columns
        ),
    ]
    checks, column_names, values = zip(*check_specs)
    return (
        df.select(
            LOAD_COLUMN,
            posexplode(array(*(value.cast("string") for value in values))).alias(
                "place", "value"
            ),
        )
        .groupBy(LOAD_COLUMN, "place", "value")
        .agg(
            lit(table_name).alias("table_name"),
            lit(list(checks))[col("place")].alias("check"),
            lit(list(column_names))[col("place")].alias("column_name"),
            count("*").alias("rows"),
        )
    )


def _detect_volume_anomalies(
    value_counts: DataFrame, table_names: list[str]
) -> DataFrame:
    """Score each load's row count against prior loads on a log scale.

    A table's initial load contains its full history, so it is excluded from the baseline. The baseline uses
    the median and interquartile range so that one bad load does not mask the next.
    """
    load_counts = value_counts.filter(col("check") == VOLUME).select(
        "table_name", LOAD_COLUMN, "rows"
    )
    zero_counts = load_counts.select(explode(lit(table_names)), LOAD_COLUMN, lit(0))
    prior_loads = _prior_loads_window("table_name")
    log_volume = log1p("observed")
    incremental_log_volume = when(col("rows_before") > 0, log_volume)
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    volumes = (
        load_counts.union(zero_counts)
        .groupBy("table_name", LOAD_COLUMN)
        .agg(F.sum("rows").cast("double").alias("observed"))
        .withColumn("rows_before", F.sum("observed").over(prior_loads))
        .withColumn(
            "quartiles",
            percentile(incremental_log_volume, [0.25, 0.5, 0.75]).over(prior_loads),
        )
        .withColumns({"usual": median, "spread": (q3 - q1) / _IQR_TO_STDDEV_RATIO})
        .dropna(subset="usual")
    )
    poisson_noise = exp(-col("usual") / 2)
    max_deviation = log(lit(VOLUME_TOLERANCE_FACTOR)) + MAX_STDDEVS * greatest(
        "spread", poisson_noise
    )
    return volumes.withColumns(
        {
            "check": lit(VOLUME),
            "expected": expm1("usual"),
            "score": F.abs(log_volume - col("usual")) / max_deviation,
        }
    )


def _detect_distribution_drift(value_counts: DataFrame) -> DataFrame:
    """Score null rates and value distributions by total variation distance from all prior loads combined."""
    bucket_counts = value_counts.filter(col("check") != VOLUME)
    totals = bucket_counts.groupBy(*_SERIES_KEYS, LOAD_COLUMN).agg(
        F.sum("rows").alias("total")
    )
    totals = totals.withColumn(
        "total_before", F.sum("total").over(_prior_loads_window(*_SERIES_KEYS))
    ).dropna()
    bucket_counts = bucket_counts.withColumn(
        "rows_before",
        zeroifnull(F.sum("rows").over(_prior_loads_window(*_SERIES_KEYS, "value"))),
    )

    total = col("total")
    total_before = col("total_before")
    share = col("rows") / total
    baseline_share = col("rows_before") / total_before
    pooled_share = (col("rows") + col("rows_before")) / (total + total_before)

    def null_rate(value_share: Column) -> Column:
        return F.max(
            when(col("value") == "true", value_share).otherwise(1 - value_share)
        )

    drift_metrics = (
        bucket_counts.join(totals, [*_SERIES_KEYS, LOAD_COLUMN])
        .groupBy(*_SERIES_KEYS, LOAD_COLUMN)
        .agg(
            F.sum(greatest(share - baseline_share, lit(0.0))).alias("distance"),
            F.sum(
                sqrt(pooled_share * (1 - pooled_share) * (1 / total + 1 / total_before))
                / 2
            ).alias("by_chance"),
            null_rate(share).alias("null_share"),
            null_rate(baseline_share).alias("usual_null_share"),
        )
    )
    is_value_mix = col("check") == VALUE_MIX
    tolerance = when(is_value_mix, SHARE_TOLERANCE[VALUE_MIX]).otherwise(
        SHARE_TOLERANCE[NULL_RATE]
    )
    return drift_metrics.withColumns(
        {
            "observed": when(is_value_mix, col("distance")).otherwise(
                col("null_share")
            ),
            "expected": when(is_value_mix, col("by_chance")).otherwise(
                col("usual_null_share")
            ),
            "score": col("distance") / (tolerance + MAX_STDDEVS * col("by_chance")),
        }
    )


def _prior_loads_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(LOAD_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
