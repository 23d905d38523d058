"""A side output for late rows dropped by the watermark, which Spark itself only counts."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, timestamp_millis, unix_millis

from playlake import files
from playlake.functions.time import DEFAULT_TIME_PATTERN, event_time
from playlake.lakehouse import Table
from playlake.sinks.batch_table import BatchTable
from playlake.streaming.runner import for_each_batch

logger = logging.getLogger(__name__)

CUTOFF_COLUMN = "cutoff"


def capture_late_rows(
    stream: DataFrame,
    time_column: str,
    table: Table,
    lateness: timedelta = timedelta(hours=1),
    time_pattern: str = DEFAULT_TIME_PATTERN,
) -> int:
    """Write the rows that `deduplicate_stream` would drop as late, each with the watermark it missed.

    Returns the number of late rows in this run. The watermark is persisted per batch, so a retried batch
    uses the same watermark as its first attempt.
    """
    spark = stream.sparkSession
    late_rows_table = BatchTable(spark, table)
    late_rows_table.register(
        stream.withColumn(
            CUTOFF_COLUMN, event_time(stream, time_column, time_pattern)
        ).schema
    )

    def get_watermark_path(batch_id: int) -> str:
        return f"{table.checkpoint}/cutoffs/{batch_id}.json"

    def process_batch(batch_df: DataFrame, batch_id: int) -> int:
        watermark_ms = (
            files.read_json(spark, get_watermark_path(batch_id))["epoch_ms"]
            if batch_id
            else 0
        )
        event_ts = event_time(batch_df, time_column, time_pattern)
        watermark = timestamp_millis(lit(watermark_ms))
        next_watermark_expr = greatest(
            unix_millis(F.max(event_ts)) - lateness // timedelta(milliseconds=1),
            lit(watermark_ms),
        )
        late_count, next_watermark_ms = batch_df.agg(
            count_if(event_ts <= watermark), next_watermark_expr
        ).first()
        if late_count:
            late_rows_table.append(
                batch_df.filter(event_ts <= watermark)
                .withColumn(CUTOFF_COLUMN, watermark)
                .hint("rebalance"),
                batch_id,
            )
        files.write_json(
            spark, get_watermark_path(batch_id + 1), {"epoch_ms": next_watermark_ms}
        )
        return late_count

    total = sum(for_each_batch(stream, table.checkpoint, process_batch))
    logger.info("%s: captured %d late rows", table.name, total)
    return total
