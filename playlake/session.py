"""Spark session setup and performance tuning. Job results do not depend on any of these settings."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Target number of rows per task for exact distinct counts.
ROWS_PER_TASK_SETTING = "spark.playlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
_SHUFFLED_BYTES_PER_ROW = 16
# Beyond this many tasks, shuffle blocks get so small that spilling is cheaper. A session may still configure more.
_MAX_TASKS = 20_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark reports only average block sizes, which would hide that skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The default INT96 timestamps have no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Every streaming run clones the session. These two settings let the clones share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SINGLE_MACHINE_SETTINGS = {
    SHUFFLE_PARTITIONS: str(os.cpu_count() or 1),
    # Without Hadoop's native library, each checkpoint file written to local disk spawns several processes.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("playlake").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply `settings` to the clone, so that concurrent jobs are unaffected."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        clone.conf.set(name, value)
    return clone


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_sized_session(df: DataFrame) -> SparkSession:
    """Return a session whose scan and shuffle parallelism scales with the row count of `df`.

    An exact distinct count holds one or more hash entries for nearly every row in a task, far exceeding the
    compressed size that Spark uses to plan tasks. If `df` fits in one task, its own session is returned.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    num_tasks = min(-(-df.count() // rows_per_task), _MAX_TASKS)
    if num_tasks <= 1:
        return spark
    settings = {
        SHUFFLE_PARTITIONS: max(num_tasks, get_shuffle_partitions(spark)),
        "spark.sql.files.minPartitionNum": max(
            num_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": rows_per_task
        * _SHUFFLED_BYTES_PER_ROW,
    }
    return clone_session(spark, {name: str(value) for name, value in settings.items()})
