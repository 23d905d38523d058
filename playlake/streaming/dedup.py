"""Deduplication of a stream across batches and restarts."""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, unix_millis, xxhash64
from pyspark.sql.types import AtomicType

from playlake.functions.names import column, unique_column_name
from playlake.functions.time import DEFAULT_TIME_PATTERN, event_time
from playlake.session import get_shuffle_partitions

DEFAULT_LATENESS = "1 hour"
# A key is hot if its pending row count reaches both this threshold and the average shuffle partition size.
HOT_KEY_ROWS = 10_000
_SAMPLE_FRACTION = 0.01
_MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LOSSLESS_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _MICROSECOND_FORMAT,
    "timestampNTZFormat": _MICROSECOND_FORMAT,
}

# For queries with a single stateful operator. By default Spark filters late rows by the previous batch's watermark
# and catches up in an extra no-data batch. This setting keeps the watermark exact even if that batch never ran.
EXACT_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}
# Deduplication emits nothing in a no-data batch, so disable it to avoid reopening the state store.
DEDUP_SETTINGS = {
    **EXACT_WATERMARK_SETTINGS,
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    time_column: str | None,
    *,
    time_pattern: str = DEFAULT_TIME_PATTERN,
    lateness: str | None = DEFAULT_LATENESS,
    thin_repeats: bool = True,
) -> DataFrame:
    """Emit one row per key, taken from the first batch in which that key is not late.

    The watermark starts at the Unix epoch and advances after each batch to the maximum event time seen minus
    `lateness`. Rows at or before the watermark are dropped, even for new keys. Rows without a valid event time
    are never late, and `lateness=None` disables the watermark. Columns are left unchanged.

    If `time_column` is one of the keys, updates are kept, only replayed rows are dropped, and state older than
    the watermark is evicted. Otherwise every key stays in the state store indefinitely.

    `thin_repeats` deduplicates before the shuffle to avoid skew from hot keys, at the cost of a Python UDF pass.
    It does not affect the result, so callers can disable it when `has_hot_key` returns False.
    """
    event_time_column = unique_column_name(stream, "event_time")
    events_df = stream.withColumn(
        event_time_column, event_time(stream, time_column, time_pattern)
    )
    if thin_repeats:
        events_df = _deduplicate_before_shuffle(events_df, keys, event_time_column)
    if lateness is not None:
        events_df = events_df.withWatermark(event_time_column, lateness)
    deduplicated_df = events_df.dropDuplicates(
        [*keys, event_time_column] if time_column in keys else list(keys)
    )
    # Reference the event time downstream, or the optimizer prunes the column and no row is ever treated as late.
    return deduplicated_df.observe(
        f"newest_kept_{uuid.uuid4().hex}", F.max(unix_millis(event_time_column))
    ).drop(event_time_column)


def has_hot_key(pending_df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is frequent enough to skew the batch, using a top-k sketch over sampled keys."""
    sample_df = pending_df.select(xxhash64(*map(column, keys)).alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    sample_count, top_key_count = sample_df.selectExpr(
        "count(*)", "get(approx_top_k(key, 1, 50000), 0).count"
    ).first()
    rows_per_partition = sample_count / max(
        4, get_shuffle_partitions(pending_df.sparkSession)
    )
    return (top_key_count or 0) >= max(
        HOT_KEY_ROWS * _SAMPLE_FRACTION, rows_per_partition
    )


def _deduplicate_before_shuffle(
    stream: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Apply map-side deduplication, which Spark's streaming deduplication does not do on its own.

    For each key in an Arrow batch, keep the latest row and one row with a null event time. These are the least
    likely to be late and include the maximum event time, so the output keys and the watermark are unaffected.
    """
    # Arrow cannot group by structs or arrays, so serialize nested keys to JSON.
    nested_keys = [
        key
        for key in keys
        if not isinstance(stream.select(column(key)).schema[0].dataType, AtomicType)
    ]
    nested_keys_json = to_json(
        struct(*map(column, nested_keys)), _LOSSLESS_FORMAT_OPTIONS
    )
    serialized_columns = (
        {unique_column_name(stream, "nested_keys"): nested_keys_json}
        if nested_keys
        else {}
    )
    key_names = [
        *stream.select(
            *(column(key) for key in keys if key not in nested_keys)
        ).columns,
        *serialized_columns,
    ]

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_columns = {
                f"key_{index}": batch[name] for index, name in enumerate(key_names)
            }
            group_columns["timeless"] = batch[time_column].is_null()
            arrow_table = pa.table(
                {
                    **group_columns,
                    "time": batch[time_column],
                    "row": np.arange(batch.num_rows),
                }
            )
            sorted_table = arrow_table.sort_by([("time", "descending")])
            latest_rows = sorted_table.group_by(
                list(group_columns), use_threads=False
            ).aggregate([("row", "first")])
            yield batch.take(np.sort(latest_rows["row_first"].to_numpy()))

    keyed_df = stream.withColumns(serialized_columns)
    return keyed_df.mapInArrow(keep_latest_per_key, keyed_df.schema).drop(
        *serialized_columns
    )
