"""Training-ready binary output: matrices of packed token ids, with document boundaries for attention masking."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    posexplode,
    substring,
)

from playlake.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
    to_lists,
)
from playlake.llm.best_fit import best_fit_decreasing
from playlake.llm.tasks import Batches, limit_arrow_batches
from playlake.llm.tokens import Pieces, Vocabulary, tokenize_and_split

_SEQUENCES_SCHEMA = (
    "n_tokens int, id_bytes int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_matrices(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    *,
    pad_id: int = 0,
    window_tokens: int = 16_000_000,
) -> DataFrame:
    """Pack tokenized documents into rows of `sequence_length`, write them to the new directory `path`, and return them.

    Only documents longer than a row are split, and no tokens are dropped. Each task packs its own input with
    best-fit decreasing, `window_tokens` at a time, so there is no shuffle. The output is Parquet, one row per sequence:

    - `input_ids`: token ids padded with `pad_id`, as little-endian unsigned integers of `id_bytes` bytes. All rows
      have the same width, so the column's buffer can be read directly as a matrix; see `as_matrix`.
    - `position_ids`: same encoding, restarting at 0 in each segment; 0 for padding.
    - `cu_seqlens`: cumulative segment lengths, starting at 0. The last entry is `n_tokens`.
    - `doc_ids`, `doc_starts`: each segment's document id and its token offset within that document.

    A null or empty text produces only the end-of-document token. Duplicate rows are each packed, a null `doc_id`
    stays null, and pieces of equal length are placed in input order. Empty input produces no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    limit_arrow_batches(docs.sparkSession)
    dtype = np.dtype(
        "<u2" if max(vocabulary.size, sequence_length, pad_id + 1) <= 1 << 16 else "<u4"
    )
    build_sequences = partial(_build_sequences, width=sequence_length, pad_id=pad_id)

    def pack_partition(batches: Batches) -> Batches:
        for window in _iter_packing_windows(
            tokenize_and_split(batches, vocabulary, sequence_length),
            window_tokens,
            dtype,
        ):
            yield from build_sequences(window)

    sequences_df = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, _SEQUENCES_SCHEMA
    )
    sequences_df = sequences_df.select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )
    sequences_df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sequences_df.schema).parquet(path)


def as_matrix(sequences: pa.RecordBatch, column: str = "input_ids") -> np.ndarray:
    """Return a zero-copy matrix view of `input_ids` or `position_ids` for a batch of stored sequences."""
    if not len(sequences):
        return np.zeros((0, 0), "<u2")
    values, _ = from_bytes(sequences[column], f"<u{sequences['id_bytes'][0]}")
    return values.reshape(len(sequences), -1)


def unpack_segments(sequences: DataFrame) -> DataFrame:
    """Return (doc_id, start, ids) for each segment. Concatenating them in `start` order reconstructs the document."""
    segments_df = sequences.select(
        "*", posexplode("doc_ids").alias("segment", "doc_id")
    )
    start_byte, end_byte = (
        get("cu_seqlens", col("segment") + offset) * col("id_bytes")
        for offset in (0, 1)
    )
    ids = substring("input_ids", start_byte + 1, end_byte - start_byte)
    return segments_df.select(
        "doc_id", get("doc_starts", "segment").alias("start"), ids.alias("ids")
    )


def _iter_packing_windows(
    piece_batches: Iterator[Pieces], window_tokens: int, dtype: np.dtype
) -> Iterator[Pieces]:
    """Concatenate consecutive batches of pieces until each window reaches `window_tokens` or the input ends."""
    while True:
        buffer, num_tokens = [], 0
        while num_tokens < window_tokens and (pieces := next(piece_batches, None)):
            buffer.append(
                (
                    pieces.doc_id,
                    pieces.number,
                    pieces.start,
                    pieces.length,
                    pieces.ids.astype(dtype),
                )
            )
            num_tokens += len(pieces.ids)
        if not buffer:
            return
        doc_ids, *other_fields = zip(*buffer)
        yield Pieces(pa.concat_arrays(doc_ids), *map(np.concatenate, other_fields))


def _build_sequences(pieces: Pieces, width: int, pad_id: int) -> Batches:
    piece_to_row = best_fit_decreasing(pieces.length, width)
    piece_order = np.argsort(piece_to_row, kind="stable")
    row_offsets = lengths_to_offsets(np.bincount(piece_to_row))
    source_offsets = lengths_to_offsets(pieces.length)
    rows_per_batch = max(1, _TOKENS_PER_BATCH // width)
    for first_row in range(0, len(row_offsets) - 1, rows_per_batch):
        bounds = row_offsets[first_row : first_row + rows_per_batch + 1]
        segments = piece_order[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        row_indices = piece_to_row[segments] - first_row
        lengths = pieces.length[segments]
        segment_offsets = lengths_to_offsets(lengths)
        ends = (segment_offsets[1:] - segment_offsets[bounds[row_indices]]).astype(
            np.int32
        )
        n_tokens = ends[bounds[1:] - 1]
        token_mask, positions = np.arange(width) < n_tokens[:, None], concat_ranges(
            0, lengths
        )
        input_ids, position_ids = (
            np.full(token_mask.shape, pad_value, pieces.ids.dtype)
            for pad_value in (pad_id, 0)
        )
        input_ids[token_mask] = pieces.ids[
            np.repeat(source_offsets[segments], lengths) + positions
        ]
        position_ids[token_mask] = positions
        yield pa.record_batch(
            {
                "n_tokens": n_tokens,
                "id_bytes": np.full(len(token_mask), input_ids.itemsize, np.int32),
                "input_ids": to_bytes(input_ids),
                "position_ids": to_bytes(position_ids),
                "cu_seqlens": to_lists(
                    np.insert(ends, bounds[:-1], 0), bounds + np.arange(len(bounds))
                ),
                "doc_ids": to_lists(pieces.doc_id.take(segments), bounds),
                "doc_starts": to_lists(pieces.start[segments], bounds),
            }
        )
