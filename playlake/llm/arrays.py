"""Ragged arrays stored as a flat NumPy array plus offsets, with conversions to and from Arrow columns."""

import numpy as np
import pyarrow as pa
import zstandard

# SplitMix64 constants (all odd).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1, dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def column_to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list column."""
    return column_to_numpy(column.flatten()), lengths_to_offsets(
        column_to_numpy(column.value_lengths().fill_null(0))
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def with_columns(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        [*rows.columns, *columns.values()], [*rows.column_names, *columns]
    )


def from_bytes(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret a string or binary column as `dtype` values plus offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_bytes(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build a binary column with one entry per list, or one per matrix row if `offsets` is omitted."""
    values = np.ascontiguousarray(values)
    if offsets is None:
        offsets = np.arange(len(values) + 1) * np.prod(values.shape[1:], dtype=int)
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to `np.unique(hashes, return_inverse=True)`, but several times faster for well-mixed 64-bit values."""
    # Pack each index into the low bits of its hash so a plain sort can replace argsort. Very few need re-sorting.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    ordered = hashes.take(order)
    for prefix in set(ordered[1:][ordered[1:] < ordered[:-1]] & ~index_mask):
        run = slice(
            np.searchsorted(ordered, prefix),
            np.searchsorted(ordered, prefix | index_mask, side="right"),
        )
        order[run] = order[run][np.argsort(ordered[run])]
        ordered[run].sort()
    is_run_start = run_start_mask(ordered)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return ordered.compress(is_run_start), inverse


def deflate(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, grouping bytes by significance for a better compression ratio."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def inflate(data: bytes) -> np.ndarray:
    """Decompress the output of `deflate` into the smallest unsigned dtype that fits the values."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = planes[-1].astype(f"<u{data[0]}")
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values
