"""Bin-pack documents into sequences using dominance reduction, then best-fit decreasing for the remaining items."""

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from playlake.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    column_to_numpy,
    with_columns,
)
from playlake.llm.best_fit import best_fit_decreasing
from playlake.llm.tasks import Batches, limit_arrow_batches, map_groups, store
from playlake.llm.tokens import Vocabulary, tokenize_and_split

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    *,
    pieces_per_task: int = 100_000,
) -> DataFrame:
    """Build a plan for packing documents into sequences of at most `capacity` tokens.

    The output columns are doc_id, piece, start, length, ids_crc32, sequence_id, offset and fixed.

    Only documents longer than `capacity` are split. The first piece may be shorter, and the rest are full length.
    Pieces are hash-partitioned into bin packing instances of about `pieces_per_task`, each reflecting the corpus's
    length distribution. `fixed` marks sequences that `find_dominating_sets` proved to be part of an optimal packing
    of their instance. Only lengths and checksums are materialized and shuffled, never text or token ids.

    Null or empty text produces only the end token. Duplicate rows are packed separately, and a null `doc_id` is
    preserved. Equal-length pieces are assigned in id order, so the result is deterministic. Empty input returns
    no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_arrow_batches(docs.sparkSession)
    describe = partial(_describe_pieces, vocabulary=vocabulary, capacity=capacity)
    pieces = store(
        docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            describe, _PIECES_SCHEMA
        )
    )
    num_instances = max(1, -(-pieces.measured["rows"] // pieces_per_task))
    # Assign duplicate rows to instances round-robin, so that a large group of duplicates does not cause skew.
    columns = pieces.rows.columns
    copies_df = (
        pieces.rows.groupBy(*columns)
        .count()
        .select(*columns, explode(sequence(lit(1), "count")).alias("copy"))
    )
    instance_id = (
        pmod(xxhash64(*columns), lit(num_instances)) + col("copy")
    ) % num_instances
    assigned_df = copies_df.select(*columns, instance_id.alias("instance"))
    schema = f"{_PIECES_SCHEMA}, sequence_id long, offset long, fixed boolean"
    return map_groups(
        assigned_df, ["instance"], partial(_pack_group, capacity=capacity), schema
    )


def _describe_pieces(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Batches:
    for pieces in tokenize_and_split(batches, vocabulary, capacity):
        checksums = [
            zlib.crc32(pieces.ids[start:end])
            for start, end in pairwise(lengths_to_offsets(pieces.length).tolist())
        ]
        columns = (
            pieces.doc_id,
            pieces.number,
            pieces.start,
            pieces.length,
            np.array(checksums, np.int64),
        )
        yield pa.record_batch(
            list(columns), ["doc_id", "piece", "start", "length", "ids_crc32"]
        )


def _pack_group(pieces: pa.RecordBatch, capacity: int) -> Batches:
    base_sequence_id = pieces["instance"][0].as_py() << 32
    pieces = pieces.drop_columns("instance")
    pieces = pieces.sort_by([(name, "ascending") for name in pieces.column_names])
    sizes = column_to_numpy(pieces["length"])
    bins, num_fixed = pack_sizes(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    cumulative_offsets = lengths_to_offsets(sizes[order])[:-1]
    offset = cumulative_offsets - cumulative_offsets[run_start_mask(bins)][bins]
    yield with_columns(
        pieces.take(order),
        sequence_id=base_sequence_id + bins,
        offset=offset,
        fixed=bins < num_fixed,
    )


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Return each item's bin index and the number of bins fixed by the reduction. Fixed bins are numbered first."""
    unassigned_by_size: dict[int, list[int]] = {}
    for item_idx, size in reversed(list(enumerate(sizes.tolist()))):
        unassigned_by_size.setdefault(size, []).append(item_idx)
    bins, num_fixed = np.full(len(sizes), -1), 0
    for dominating_set in find_dominating_sets(sizes.tolist(), capacity):
        for size in dominating_set:
            bins[unassigned_by_size[size].pop()] = num_fixed
        num_fixed += 1
    remaining_idx = np.flatnonzero(bins < 0)
    bins[remaining_idx] = num_fixed + best_fit_decreasing(
        sizes[remaining_idx], capacity
    )
    return bins, num_fixed


def find_dominating_sets(
    sizes: Iterable[int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield sets of up to three sizes that can each be assigned to a bin without loss of optimality.

    Implements the reduction of Martello and Toth ("Lower bounds and reduction procedures for the bin packing
    problem"). Set A dominates set B if B can be partitioned so that each subset sums to no more than a distinct
    item of A. Fixing a set shrinks the instance, so the sizes are scanned repeatedly in descending order until
    a full pass fixes nothing.
    """
    free_sizes, reduced = _FreeSizes(sizes), True
    while reduced:
        reduced = False
        for size in free_sizes.distinct[::-1]:
            while free_sizes.count[size]:
                free_sizes.remove(size)
                completion = _find_dominating_completion(free_sizes, capacity - size)
                if completion is None:
                    free_sizes.add(size)
                    break
                for other_size in completion:
                    free_sizes.remove(other_size)
                reduced = True
                yield size, *completion


def _find_dominating_completion(
    free_sizes: "_FreeSizes", remaining_capacity: int
) -> tuple[int, ...] | None:
    """Return the sizes that dominate every other way to fill `remaining_capacity`, or None if dominance is not proven."""
    largest = next(free_sizes.descending(remaining_capacity), None)
    if largest is None:
        return ()
    if largest == remaining_capacity:
        return (largest,)
    smallest = list(islice(free_sizes.ascending(), 3))
    if len(smallest) < 2 or sum(smallest[:2]) > remaining_capacity:
        return (largest,)
    if len(smallest) == 3 and sum(smallest) <= remaining_capacity:
        return None

    # At most two items fit, so it is enough to pair each size with the largest other item that fits with it.
    pairs = [
        (size, other_size)
        for size in free_sizes.up_to(largest)
        if (other_size := free_sizes.partner(size, remaining_capacity))
    ]
    if max(map(sum, pairs)) <= largest:
        return (largest,)
    first, second = pairs[-1]
    if first == largest and all(
        other_size <= second or size + other_size <= first for size, other_size in pairs
    ):
        return first, second
    return None


class _FreeSizes:
    """A sorted multiset of the sizes of items not yet assigned to a bin."""

    def __init__(self, sizes: Iterable[int]) -> None:
        self.count = Counter(sizes)
        self.distinct = sorted(self.count)

    def add(self, size: int) -> None:
        self.count[size] += 1
        if self.count[size] == 1:
            self.distinct.insert(bisect_left(self.distinct, size), size)

    def remove(self, size: int) -> None:
        self.count[size] -= 1
        if not self.count[size]:
            del self.distinct[bisect_left(self.distinct, size)]

    def up_to(self, limit: int) -> list[int]:
        return self.distinct[: bisect_right(self.distinct, limit)]

    def ascending(self) -> Iterator[int]:
        return chain.from_iterable(
            repeat(size, self.count[size]) for size in self.distinct
        )

    def descending(self, limit: int) -> Iterator[int]:
        sizes = (
            self.distinct[i]
            for i in reversed(range(bisect_right(self.distinct, limit)))
        )
        return chain.from_iterable(repeat(size, self.count[size]) for size in sizes)

    def partner(self, size: int, remaining_capacity: int) -> int | None:
        """Return the largest other item size, at most `size`, that fits with `size` in `remaining_capacity`, if any."""
        candidates = self.descending(min(size, remaining_capacity - size))
        if 2 * size <= remaining_capacity:
            next(candidates)
        return next(candidates, None)
