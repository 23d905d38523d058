"""Word shingle sets: hashing, MinHash signatures, and exact and estimated pairwise similarity."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from playlake.llm.words import Words

NUM_MINHASHES = 128
SKETCH_BITS = 4

_MULTIPLIERS = (
    mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_PAIRS_PER_CHUNK = 1 << 15
_TOKENS_PER_CHUNK = 1 << 11


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's `width`-word shingles, and the per-text offsets.

    A text with fewer than `width` words produces a single shingle.
    """
    words = Words(texts)
    counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - width]
    counts = np.maximum(counts - width + 1, 1)
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1]] = True
    return hashes[is_first], lengths_to_offsets(
        segment_sums(is_first, offsets, np.int64)
    )


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    return np.column_stack(
        [
            segment_sums(shingles, offsets),
            segment_sums(mix64(shingles + GOLDEN_GAMMA), offsets),
        ]
    )


def compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one MinHash signature row per set.

    The probability that two signatures match in a given column is the Jaccard similarity of their sets.
    """
    hashes32 = shingles.astype(np.uint32)
    permuted = np.empty(len(shingles), np.uint32)
    columns = [
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), offsets[:-1]
        )
        for multiplier in _MULTIPLIERS
    ]
    return np.column_stack(columns)


def sketch(signatures: np.ndarray) -> np.ndarray:
    """Pack the low bits of each `compute_minhashes` signature into consecutive bit planes (b-bit MinHash)."""
    planes = (
        signatures.astype(np.uint8)[:, None, :]
        >> np.arange(SKETCH_BITS, dtype=np.uint8)[:, None]
    )
    return np.packbits(planes & 1, axis=2, bitorder="little")


class Sketches:
    """The `sketch` output for many sets, addressed by index. Two sets match in a column if all its bit planes match."""

    def __init__(self, sketches: np.ndarray) -> None:
        by_set = sketches.view("<u8").reshape(len(sketches), SKETCH_BITS, -1)
        self.planes = np.ascontiguousarray(by_set.transpose(1, 2, 0))

    def tokens(self, indices: np.ndarray, column: int) -> np.ndarray:
        bits = (self.planes[:, column // 64, indices] >> column % 64 & 1).astype(int)
        return (1 << np.arange(SKETCH_BITS)) @ bits

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the matching columns for each pair of sets, given two broadcast-compatible index arrays."""
        mismatches = np.bitwise_or.reduce(
            self.planes.take(left, axis=2) ^ self.planes.take(right, axis=2)
        )
        return NUM_MINHASHES - np.bitwise_count(mismatches).sum(axis=0, dtype=np.uint8)

    def agreeing_pairs(
        self, left: np.ndarray, right: np.ndarray | None, min_agreement: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of index pairs that match in at least `min_agreement` columns.

        Compares `left` with `right`, or with itself if `right` is None.
        """
        chunk_size = max(
            1, _PAIRS_PER_CHUNK // max(1, len(left if right is None else right))
        )
        for start in range(0, len(left), chunk_size):
            chunk = left[start : start + chunk_size]
            candidates = left[start:] if right is None else right
            row, column = np.nonzero(
                self.agreement(chunk[:, None], candidates[None]) >= min_agreement
            )
            yield chunk[row], candidates[column]


def compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles each `left` set shares with every other set in `right`, using indicator matrix products."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = parent_indices(offsets)[order[is_shared]]
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(left), len(right)))
    chunk_starts = np.flatnonzero(
        run_start_mask(shingle_ids // _TOKENS_PER_CHUNK)
    ).tolist()
    for start, end in pairwise([*chunk_starts, len(shingle_ids)]):
        indicator = np.zeros(
            (len(offsets) - 1, shingle_ids[end - 1] - shingle_ids[start] + 1),
            np.float32,
        )
        indicator[set_ids[start:end], shingle_ids[start:end] - shingle_ids[start]] = 1
        counts += indicator[left] @ indicator[right].T
    return counts
