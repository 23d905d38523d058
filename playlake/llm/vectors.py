"""Shared embedding utilities: validation, matrix conversion, space-partitioning trees, and cogrouping by cell."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playlake.llm.arrays import from_lists
from playlake.llm.tasks import Batches, broadcast_if_small, map_groups, sample, store
from playlake.scratch import MaterializedFrame

# Split a cell only if each half would have at least this many sampled vectors.
MIN_SAMPLE_PER_CELL = 8


def is_valid_embedding() -> Column:
    """Return a predicate rejecting an `embedding` that is null, empty or zero, or has a null or non-finite value."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (is_finite & exists("embedding", lambda value: value != 0)).eqNullSafe(True)


def fingerprint() -> Column:
    """Return a 128-bit fingerprint of `embedding`. Equal embeddings have equal fingerprints."""
    return struct(
        *(xxhash64(lit(half), "embedding").alias(half) for half in ("low", "high"))
    )


def as_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding shorter vectors to `width`."""
    values, offsets = from_lists(embeddings)
    if len(values) == len(embeddings) * width:
        return values.reshape(-1, width).astype(float)
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow. Rows must be non-zero."""
    with np.errstate(over="ignore"):
        squared_norms = np.vecdot(matrix, matrix)
    if not ((1e-200 < squared_norms) & (squared_norms < 1e200)).all():
        return l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))
    return matrix / np.sqrt(squared_norms)[:, None]


def collect_sample(vectors: MaterializedFrame, size: int, key: str) -> pa.RecordBatch:
    table = sample(vectors, size, key).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def choose_tree_depth(target_cells: float, sample_size: int) -> int:
    """Return the tree depth needed for at least `target_cells` cells, capped by what the sample size supports."""
    return int(
        min(
            np.ceil(np.log2(max(1, target_cells))),
            np.log2(max(1, sample_size / MIN_SAMPLE_PER_CELL)),
        )
    )


@dataclass(frozen=True)
class Tree:
    """A complete binary tree of hyperplanes. The root is 1; node `n` has children `2n` (below) and `2n + 1` (above)."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        depth: int,
        direction_fn: Callable[[np.ndarray, int], np.ndarray],
    ) -> "Tree":
        """Build a tree by splitting each node's points at the median along `direction_fn(node_points, level)`."""
        tree = cls(
            np.zeros((1 << depth, points.shape[1]), np.float32), np.zeros(1 << depth)
        )
        points_by_node = {1: points}
        for node in range(1, tree.cells):
            node_points = points_by_node.pop(node)
            tree.normals[node] = direction_fn(node_points, node.bit_length() - 1)
            projections = node_points @ tree.normals[node]
            tree.offsets[node] = np.median(projections)
            points_by_node[2 * node], points_by_node[2 * node + 1] = np.array_split(
                node_points[np.argsort(projections, kind="stable")], 2
            )
        return tree

    @property
    def cells(self) -> int:
        return len(self.offsets)

    @property
    def depth(self) -> int:
        return self.cells.bit_length() - 1

    def margins(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the signed margin of each point relative to its node's hyperplane."""
        return (points * self.normals[nodes]).sum(axis=1) - self.offsets[nodes]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self.margins(points, nodes) > 0)
        return nodes - self.cells


def cogroup_by_cell(
    left: DataFrame,
    right: DataFrame,
    rows_per_task: int,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Apply `func(left_batch, right_batch)` so that each left/right row pair in a cell is processed exactly once.

    Both DataFrames must have the same columns, including the `cells` array, which is exploded to `cell` in the
    batches. To handle skew, both sides of a large cell are salted into blocks of about `rows_per_task` rows, and
    each call receives one block from each side.
    """
    union_df = left.withColumn("visits", lit(False)).unionByName(
        right.withColumn("visits", lit(True))
    )
    data_cols = [name for name in left.columns if name != "cells"]
    exploded_df = (
        union_df.withColumn("draw", xxhash64(*data_cols))
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    is_right = col("visits")
    block_counts_df = exploded_df.groupBy("cell").agg(
        ceil(count_if(~is_right) / rows_per_task).alias("rooms"),
        ceil(count_if(is_right) / rows_per_task).alias("turns"),
    )
    shared_cells = store(
        block_counts_df.filter((col("rooms") > 0) & (col("turns") > 0))
    )
    salt = pmod("draw", when(is_right, col("turns")).otherwise(col("rooms")))
    other_side_salts = sequence(
        lit(0), when(is_right, col("rooms")).otherwise(col("turns")) - 1
    )
    replicated_df = exploded_df.join(
        broadcast_if_small(shared_cells), "cell"
    ).withColumn("opposite", explode(other_side_salts))
    left_salt = when(is_right, col("opposite")).otherwise(salt)
    right_salt = when(is_right, salt).otherwise(col("opposite"))

    def process_group(group: pa.RecordBatch) -> Batches:
        right_mask = group["visits"].to_numpy(zero_copy_only=False)
        if right_mask.any() and not right_mask.all():
            yield from func(group.filter(~right_mask), group.filter(right_mask))

    salted_df = replicated_df.select(
        *data_cols, "visits", "cell", left_salt.alias("room"), right_salt.alias("turn")
    )
    return map_groups(salted_df, ["cell", "room", "turn"], process_group, schema)
