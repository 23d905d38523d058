"""Replay of archived deliveries in their original arrival order.

The output of incremental jobs depends on batch boundaries and ordering. Replaying the archive one delivery
at a time reproduces their tables, for example after a transformation or a rule has changed.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playlake import files
from playlake.concurrency import run_concurrently
from playlake.scratch import create_scratch_folder
from playlake.sources.base import DataFrameSource
from playlake.tables import LOAD_COLUMN

_DELIVERY_COLUMN = "delivery"


def list_load_numbers(*archives: DataFrame) -> list[int]:
    """Return the distinct load numbers across all archives, in ascending order."""
    loads_df = reduce(
        DataFrame.union, (archive.select(LOAD_COLUMN) for archive in archives)
    )
    return sorted(row[LOAD_COLUMN] for row in loads_df.distinct().collect())


def rows_as_of_load(archive: DataFrame, load_no: int | None) -> DataFrame:
    """Return the rows delivered up to and including `load_no`, or all rows if it is None."""
    return archive if load_no is None else archive.filter(col(LOAD_COLUMN) <= load_no)


def source_as_of_load(
    archives: Mapping[str, DataFrame], load_no: int | None = None
) -> DataFrameSource:
    """Return a source over the archives as of `load_no`, which defaults to the latest load."""
    return DataFrameSource(lambda _, table: rows_as_of_load(archives[table], load_no))


def replay_deliveries(
    spark: SparkSession, archives: Mapping[str, DataFrame]
) -> Iterator[int | None]:
    """Move each delivery in order into the target folders (the keys of `archives`) and yield its load number.

    Each table is read and partitioned once, so publishing a delivery takes a single rename. An empty table
    gets one empty file to preserve its schema. If all tables are empty, None is yielded once.
    """
    staged = dict(
        zip(archives, run_concurrently(spark, _split_by_delivery, archives.values()))
    )
    for folder, delivery_paths in staged.items():
        files.make_folder(spark, folder)
        if not delivery_paths:
            archives[folder].write.parquet(f"{folder}/{_DELIVERY_COLUMN}_none")
    for load_no in sorted(set().union(*staged.values())) or [None]:
        for folder, delivery_paths in staged.items():
            if load_no in delivery_paths:
                files.move(
                    spark,
                    delivery_paths[load_no],
                    f"{folder}/{_DELIVERY_COLUMN}_{load_no}",
                )
        yield load_no


def _split_by_delivery(archive: DataFrame) -> dict[int, str]:
    """Write the archive partitioned by delivery and return the partition paths keyed by load number."""
    spark = archive.sparkSession
    root = f"{create_scratch_folder(spark, 'deliveries')}/waiting"
    archive.withColumn(_DELIVERY_COLUMN, col(LOAD_COLUMN)).write.partitionBy(
        _DELIVERY_COLUMN
    ).parquet(root)
    partition_names = [entry.name for entry in files.list_folder(spark, root)]
    return {
        int(name.removeprefix(f"{_DELIVERY_COLUMN}=")): f"{root}/{name}"
        for name in partition_names
    }
