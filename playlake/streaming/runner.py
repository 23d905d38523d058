"""Helpers that run a streaming query over all available input. Each run resumes from the checkpoint."""

import uuid
from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from playlake.lakehouse import Table
from playlake.session import clone_session
from playlake.sinks import catalog

Result = TypeVar("Result")

# State can grow to every key ever seen, so keep it on disk. Session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Retain progress for every batch in a run; by default Spark keeps only the last 100.
_PROGRESS_RETENTION_SETTINGS = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}


def append_to_table(
    stream: DataFrame,
    table: Table,
    settings: Mapping[str, str] | None = None,
    file_format: str | None = None,
) -> list[StreamingQueryProgress]:
    """Append the stream's pending rows to a catalog table with exactly-once semantics.

    The table is created on the first run, and later runs add new columns to its schema without rewriting
    existing files. `settings` are Spark settings scoped to this query. `file_format` must be one of
    `catalog.FORMATS`; an existing table keeps its format and rejects a different one.
    """
    spark = stream.sparkSession
    file_format = catalog.register(spark, table, stream.schema, file_format)
    writer = (
        _create_writer(stream, settings or {})
        .format(file_format)
        .outputMode("append")
        .option("path", table.data)
    )
    try:
        return _run_query(
            writer.option("compression", catalog.COMPRESSION), table.checkpoint
        )
    finally:
        spark.catalog.refreshTable(table.name)


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], Result],
) -> list[Result]:
    """Call `process_batch` with each pending micro-batch and its ID, and return the results.

    An interrupted batch is retried with the same ID, so `process_batch` must be idempotent.
    """
    results = []
    _run_query(
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: results.append(process_batch(batch_df, batch_id))
        ),
        checkpoint,
    )
    return results


def _create_writer(stream: DataFrame, settings: Mapping[str, str]) -> DataStreamWriter:
    """Create the writer in a cloned session to isolate `settings`, since a query inherits its session's config."""
    spark = stream.sparkSession
    view = f"stream_{uuid.uuid4().hex}"
    defaults = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_DEFAULTS.items()
    }
    stream.createTempView(view)
    try:
        return (
            clone_session(
                spark, {**defaults, **_PROGRESS_RETENTION_SETTINGS, **settings}
            )
            .table(view)
            .writeStream
        )
    finally:
        spark.catalog.dropTempView(view)


def _run_query(
    writer: DataStreamWriter, checkpoint: str
) -> list[StreamingQueryProgress]:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query.recentProgress
