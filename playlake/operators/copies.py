"""Collapse duplicate rows so each distinct row is processed once, then restore the duplicates."""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from playlake.functions.names import column
from playlake.scratch import materialize_with_metrics
from playlake.session import get_shuffle_partitions

# Rows with more copies than this are restored in chunks distributed across tasks.
COPIES_PER_CHUNK = 1_000


@dataclass(frozen=True)
class Counted:
    """Distinct `rows` with their occurrence count in the column `name`; `most` is the maximum count."""

    rows: DataFrame
    name: str
    most: int

    @classmethod
    def of(cls, df: DataFrame, count_col: str) -> "Counted":
        counts_df = df.groupBy(*map(column, df.columns)).agg(
            count("*").alias(count_col)
        )
        materialized, metrics = materialize_with_metrics(
            counts_df, most=zeroifnull(F.max(count_col))
        )
        return cls(materialized, count_col, metrics["most"])

    def restore(self, df: DataFrame) -> DataFrame:
        """Repeat each row of a DataFrame derived from `rows` by its count, treating a null count as 1."""
        copies = coalesce(self.name, lit(1))
        index_col = f"{self.name}_step"
        if self.most > COPIES_PER_CHUNK:
            chunk_size = lit(max(COPIES_PER_CHUNK, isqrt(self.most)))
            df = (
                df.withColumn(
                    index_col, explode(sequence(lit(0), copies - 1, chunk_size))
                )
                .withColumn(self.name, least(chunk_size, copies - col(index_col)))
                .repartition(get_shuffle_partitions(df.sparkSession))
            )
        return df.withColumn(index_col, explode(sequence(lit(1), copies))).drop(
            self.name, index_col
        )
