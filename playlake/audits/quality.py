"""Data profiling and quality metrics for choosing keys, validation rules and cleaning recipes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    lit,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from playlake.functions.measures import LONGEST_PLAY_SECONDS
from playlake.functions.names import column
from playlake.operators.expectations import compute_rule_metrics
from playlake.session import get_sized_session
from playlake.tables import LOAD_COLUMN, PLAYS, STAR_TABLES

PLAY_RULES = {
    "has_user": "user_id IS NOT NULL",
    "has_track": "track_id IS NOT NULL",
    "has_time": "stream_timestamp IS NOT NULL",
    "sane_duration": f"listen_duration BETWEEN 0 AND {LONGEST_PLAY_SECONDS}",
}

# A key is hot if it appears in at least 1 / HOT_KEY_ONE_IN of all rows.
HOT_KEY_ONE_IN = 200


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the play records that pass and fail each quality rule, per load."""
    return compute_rule_metrics(
        PLAYS.read(spark, data_dir), PLAY_RULES, LOAD_COLUMN
    ).withColumnRenamed("dropped", "load_dropped")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null and exact distinct counts, plus blank count and max length for strings.

    Each column is scanned and grouped separately. In a single aggregation, every distinct value would need a hash
    entry wide enough for all columns and all their metrics.
    """
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    def profile_field(field: StructField) -> DataFrame:
        value_counts = df.groupBy(column(field.name).alias("value")).count()
        is_string = isinstance(field.dataType, StringType)
        return value_counts.agg(
            lit(field.name).alias("column_name"),
            zeroifnull(F.sum("count")).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            (count_rows_where(trim(value) == "") if is_string else lit(None))
            .cast("long")
            .alias("blank_count"),
            (F.max(length(value)) if is_string else lit(None))
            .cast("int")
            .alias("max_length"),
        )

    return reduce(DataFrame.union, map(profile_field, df.schema))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `profile_columns` on every star schema table."""
    spark = get_sized_session(
        reduce(
            DataFrame.union,
            (table.read(spark, data_dir).select() for table in STAR_TABLES),
        )
    )
    profiles = (
        profile_columns(table.read(spark, data_dir)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STAR_TABLES
    )
    return reduce(DataFrame.union, profiles)


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], one_in: int = HOT_KEY_ONE_IN
) -> DataFrame:
    """Find each column's values that appear in at least 1 / `one_in` of the rows. The columns must share a type.

    A frequent-items sketch with 2 * `one_in` counters per column has no false negatives, regardless of row
    order. A second pass counts the few candidates exactly, so no other keys are shuffled.
    """
    candidates = df.freqItems(list(columns), support=1 / (2 * one_in)).first()
    candidate_cols = [
        when(column(name).isin(values), column(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], None, "column_name", "key_value")
        .filter(isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") * one_in >= df.count())
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and tracks that account for at least 0.5% of play records and so cause join skew."""
    return find_hot_keys(PLAYS.read(spark, data_dir), ["user_id", "track_id"])
