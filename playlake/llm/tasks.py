"""Helpers for running NumPy code on size-bounded batches in Spark tasks and materializing intermediate results."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit, pmod, xxhash64

from playlake.llm.arrays import run_start_mask, column_to_numpy
from playlake.scratch import MaterializedFrame

Batches = Iterator[pa.RecordBatch]

# Process text in chunks of this size so that temporary arrays fit in the CPU cache.
MAX_CHUNK_BYTES = 1 << 20
# A materialized frame is broadcast only if its measured size is within both limits.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_RESULTS_PER_BATCH = 256
_ROWS_PER_FILE = 1_000_000


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Each core buffers several copies of a batch off-heap. The setting is not restored because evaluation is lazy.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * MAX_CHUNK_BYTES))


def release_unused_memory() -> None:
    """Return unused allocator memory to the OS. A reused Python worker would otherwise hold it after the task ends."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def store(
    df: DataFrame, max_row_count: int | None = None, **metrics: Column
) -> MaterializedFrame:
    """Materialize `df` in the shared directory, record its row count as `rows`, and clean up its shuffle files.

    For narrow rows, pass a known upper bound as `max_row_count` to coalesce the output into a few files,
    regardless of the number of input partitions.
    """
    if max_row_count is not None:
        df = df.coalesce(
            max(
                df.sparkSession.sparkContext.defaultParallelism,
                max_row_count // _ROWS_PER_FILE,
            )
        )
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return MaterializedFrame(df, rows=count("*"), **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(frame: MaterializedFrame) -> DataFrame:
    """Return the frame's rows, with a broadcast hint if small. Larger frames rely on Spark's skew-aware shuffle."""
    is_small = (
        frame.measured["rows"] <= BROADCAST_ROWS
        and frame.stored_bytes <= BROADCAST_BYTES
    )
    return broadcast(frame.rows) if is_small else frame.rows


def sample(frame: MaterializedFrame, size: int, *key: Column | str) -> DataFrame:
    """Sample up to `size` rows, selected and ordered by a hash of `key`. Prefiltering keeps the sort small."""
    key_hash = xxhash64(*key)
    candidates_df = frame.rows.filter(
        pmod(key_hash, lit(max(1, frame.measured["rows"]))) < 2 * size + 64
    )
    return candidates_df.orderBy(key_hash).limit(size)


def rebatch_by_bytes(
    batches: Batches, column: str, max_bytes: int = MAX_CHUNK_BYTES
) -> Batches:
    """Rebatch rows, ending each batch with the row that brings `column` to `max_bytes`. Rows are never split."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        # Add a fixed overhead per row so that batches of empty texts are also bounded.
        cumulative_bytes = np.cumsum(
            column_to_numpy(pc.binary_length(batch[column]).fill_null(0)).astype(
                np.int64
            )
            + 64
        )
        start = 0
        while start < len(batch):
            consumed_bytes = cumulative_bytes[start - 1] if start else 0
            stop = min(
                len(batch),
                np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes) + 1,
            )
            buffer.append(batch.slice(start, stop - start))
            start = stop
            remaining_bytes = remaining_bytes - (
                cumulative_bytes[stop - 1] - consumed_bytes
            )
            if remaining_bytes <= 0:
                yield _concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield _concat_batches(buffer)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Group rows by the integer columns `keys` and apply `func` to each group. The caller must bound group sizes.

    Unlike `applyInArrow`, this transfers many small groups to and from Python in a single batch.
    """

    def process_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for _, slices in groupby(
            _iter_group_slices(batches, keys), key=lambda item: item[0]
        ):
            for result in func(_concat_batches([batch for _, batch in slices])):
                buffer.append(result)
                buffered_bytes += result.get_total_buffer_size()
                if (
                    len(buffer) >= _RESULTS_PER_BATCH
                    or buffered_bytes >= MAX_CHUNK_BYTES
                ):
                    yield _concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _concat_batches(buffer)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _iter_group_slices(
    batches: Batches, keys: Sequence[str]
) -> Iterable[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        columns = [column_to_numpy(batch[key]) for key in keys]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(batch)]
        ):
            yield [column[start] for column in columns], batch.slice(
                start, stop - start
            )


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
