"""Compact a gold table's batches into one folder and clean up superseded folders."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playlake import files
from playlake.lakehouse import Lakehouse
from playlake.sinks.batch_table import BatchTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StorageStats:
    """Stored row and file counts for a table, including superseded data."""

    rows: int
    files: int


@dataclass(frozen=True)
class MaintenanceResult:
    """Storage statistics before and after maintenance.

    `left_to_expire` lists superseded folders that were not deleted because another application wrote them.
    """

    before: StorageStats
    after: StorageStats
    left_to_expire: Sequence[str]


def maintain(
    spark: SparkSession, lake: Lakehouse, table_name: str
) -> MaintenanceResult:
    """Compact a gold table without changing its visible rows or the results of later merges.

    Superseded folders are deleted only after the compacted folder is readable, so an interrupted run is safe to
    retry. In-flight queries may fail, and merges must not run concurrently. Only folders written by the current
    application are deleted; the rest are reported for cleanup by a storage retention policy or an operator.
    """
    if not (storage := BatchTable.stored_at(spark, lake.gold(table_name))):
        raise ValueError(f"{lake.gold(table_name).folder} holds no merged table")
    stats_before = _get_storage_stats(storage)
    storage.compact()
    undeleted = [
        folder
        for folder in storage.superseded_folders()
        if not files.remove_owned_folder(spark, folder)
    ]
    result = MaintenanceResult(stats_before, _get_storage_stats(storage), undeleted)
    logger.info("%s: %s", storage.table.name, result)
    return result


def _get_storage_stats(storage: BatchTable) -> StorageStats:
    """Count stored rows and files, reading only the Parquet footers."""
    df = (
        storage.spark.read.schema("any int")
        .option("recursiveFileLookup", True)
        .parquet(storage.table.data)
    )
    return StorageStats(df.count(), len(df.inputFiles()))
