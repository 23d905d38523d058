"""Near-duplicate embedding detection with an exact pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity `t` have a squared distance of `2 - 2t`. That distance is a sum over blocks of
coordinates, so at least one block contributes no more than its proportional share. A range join per block
therefore finds every pair, and it runs in a low-dimensional space where spatial partitioning is effective. A random
rotation is applied first to spread the variance evenly across blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, size, when

from playlake.llm.arrays import (
    lengths_to_offsets,
    matrix_to_lists,
    to_lists,
    column_to_numpy,
    with_columns,
)
from playlake.llm.classes import (
    LINKS_SCHEMA,
    LinkAccumulator,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
)
from playlake.llm.tasks import Batches, store
from playlake.llm.vectors import (
    Tree,
    as_matrix,
    choose_tree_depth,
    collect_sample,
    fingerprint,
    is_valid_embedding,
    cogroup_by_cell,
    l2_normalize,
)

# Tolerances added to distance budgets in double and single precision. Both far exceed the rounding error.
_SLACK, _SINGLE_SLACK = 1e-12, 1e-5
_COSINE_TOLERANCE = 1e-3
_ROUTING_BATCH_ROWS = 1_024
_PAIRS_PER_CHUNK = 1 << 18
_CANDIDATES_PER_CHUNK = 1 << 11


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    *,
    block_width: int = 8,
    cell_size: int = 8_192,
    sample_size: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return one (vec_id, n_links, component_id, kept) row per vector.

    `component_id` is the smallest ID in the connected component, and `kept` is true for the vector with that ID.

    Two vectors are linked if and only if their double-precision cosine similarity is at least `min_cosine`. Each
    block's subspace is partitioned into cells of about `cell_size` vectors, using the medians of `sample_size`
    sampled vectors; the sample only affects partition balance. Each vector has one home cell per block and probes
    the cells within its distance budget.

    Vectors that are null, empty or zero, or contain a null or infinite element, are never linked. Shorter vectors
    are zero-padded. Identical vectors are deduplicated before the join, and repeated rows are linked like any other
    duplicates. A row with a null `vec_id` is kept only if its component has no other ID. Empty input returns no rows.
    """
    fingerprint_col = when(is_valid_embedding(), fingerprint())
    df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        fingerprint_col.alias("fingerprint"),
        "embedding",
    )
    distinct = deduplicate_by_fingerprint(df.filter(isnotnull("fingerprint")))
    dim = distinct.rows.agg(F.max(size("embedding"))).first()[0] or 1
    sample = as_matrix(
        collect_sample(distinct, sample_size, "fingerprint")["embedding"], dim
    )
    depth = choose_tree_depth(distinct.measured["rows"] / cell_size, len(sample))
    subspaces = Subspaces.fit(
        l2_normalize(sample), min_cosine, block_width, depth, seed
    )

    points = distinct.rows.select("node", "copies", "embedding")
    schema = f"{points.schema.toDDL()}, homes array<long>, visited array<long>"
    routed = store(
        points.mapInArrow(partial(_route_to_cells, subspaces=subspaces), schema)
    ).rows
    task_links = cogroup_by_cell(
        routed.select(*points.columns, "homes", col("homes").alias("cells")),
        routed.select(*points.columns, "homes", col("visited").alias("cells")),
        2 * cell_size,
        partial(_join_cell, subspaces=subspaces, min_cosine=min_cosine),
        LINKS_SCHEMA,
    )
    return assign_duplicate_classes(df.drop("embedding"), distinct, task_links).select(
        col("id").alias("vec_id"),
        "n_links",
        col("class_id").alias("component_id"),
        col("id").eqNullSafe(col("class_id")).alias("kept"),
    )


@dataclass(frozen=True)
class Subspaces:
    """Blocks of rotated coordinates. Block `b` starts at `bounds[b]` and has a squared-distance budget and k-d tree."""

    rotation: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        min_cosine: float,
        block_width: int,
        depth: int,
        seed: int,
    ) -> "Subspaces":
        dim = sample.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim))).Q
        bounds = np.linspace(0, dim, -(-dim // block_width) + 1).round().astype(int)
        trees = [
            Tree.fit(sample @ rotation[:, start:end], depth, _next_axis)
            for start, end in pairwise(bounds)
        ]
        return cls(
            rotation,
            bounds,
            (2 - 2 * min_cosine) * np.diff(bounds) / dim + _SLACK,
            trees,
        )

    def directions(self, rows: pa.RecordBatch) -> np.ndarray:
        return l2_normalize(as_matrix(rows["embedding"], len(self.rotation)))

    def project(self, unit_vectors: np.ndarray, block: int) -> np.ndarray:
        return (
            unit_vectors @ self.rotation[:, self.bounds[block] : self.bounds[block + 1]]
        )

    def first_block_within_budget(self, differences: np.ndarray) -> np.ndarray:
        """Return each pair's first matching block. Only that block emits the pair, avoiding a deduplication shuffle."""
        sq_distances = np.add.reduceat(
            np.square(differences @ self.rotation), self.bounds[:-1], axis=1
        )
        return np.argmax(sq_distances <= self.budgets, axis=1)


def _next_axis(points: np.ndarray, level: int) -> np.ndarray:
    return np.arange(points.shape[1]) == level % points.shape[1]


def _route_to_cells(batches: Batches, subspaces: Subspaces) -> Batches:
    """Add each vector's home and probe cells. Pairs that span two cells are probed only from the lower-numbered one."""
    for batch in batches:
        for offset in range(0, len(batch), _ROUTING_BATCH_ROWS):
            rows = batch.slice(offset, _ROUTING_BATCH_ROWS)
            unit_vectors = subspaces.directions(rows)
            home_cells = []
            probes = []
            for block, tree in enumerate(subspaces.trees):
                points = subspaces.project(unit_vectors, block)
                home_cell = tree.cell_of(points)
                point_idx, cell = _cells_in_range(
                    tree, points, subspaces.budgets[block] + _SINGLE_SLACK
                )
                home_cells.append(block * tree.cells + home_cell)
                probes.append(
                    np.stack([point_idx, block * tree.cells + cell])[
                        :, cell >= home_cell[point_idx]
                    ]
                )
            point_idx, cell = np.hstack(probes)
            probe_cells = to_lists(
                cell[np.argsort(point_idx)], lengths_to_offsets(np.bincount(point_idx))
            )
            yield with_columns(
                rows,
                homes=matrix_to_lists(np.column_stack(home_cells)),
                visited=probe_cells,
            )


def _cells_in_range(
    tree: Tree, points: np.ndarray, budget: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point index, cell) pairs where the squared distance to the cell's bounding box is within `budget`."""
    point_idx = np.arange(len(points))
    node = np.ones(len(points), np.int64)
    sq_distances = np.zeros(points.shape)
    for level in range(tree.depth):
        margin = tree.margins(points[point_idx], node)
        axis = level % points.shape[1]
        far_sq_distances = sq_distances.copy()
        far_sq_distances[:, axis] = np.maximum(sq_distances[:, axis], margin**2)
        near_child = 2 * node + (margin > 0)
        visit_far = far_sq_distances.sum(axis=1) <= budget
        point_idx = np.append(point_idx, point_idx[visit_far])
        node = np.append(near_child, near_child[visit_far] ^ 1)
        sq_distances = np.vstack([sq_distances, far_sq_distances[visit_far]])
    return point_idx, node - tree.cells


def _join_cell(
    residents: pa.RecordBatch,
    visitors: pa.RecordBatch,
    subspaces: Subspaces,
    min_cosine: float,
) -> Batches:
    rows = pa.concat_batches([residents, visitors])
    cell = residents["cell"][0].as_py()
    block = cell // subspaces.trees[0].cells
    unit_vectors = subspaces.directions(rows)
    links = LinkAccumulator(rows)
    is_home_cell = (
        column_to_numpy(rows["homes"].flatten()).reshape(len(rows), -1)[:, block]
        == cell
    )
    home_points, probe_points = np.split(
        subspaces.project(unit_vectors, block), [len(residents)]
    )
    unit_vectors_f32 = unit_vectors.astype(np.float32)

    def compute_cosines(vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return np.vecdot(*vectors.take(pairs, axis=0))

    for pairs in _range_join(
        probe_points, home_points, subspaces.budgets[block] + _SINGLE_SLACK
    ):
        pairs[0] += len(residents)
        pairs = pairs[
            :,
            compute_cosines(unit_vectors_f32, pairs) >= min_cosine - _COSINE_TOLERANCE,
        ]
        if pairs.size:
            is_canonical = ~is_home_cell[pairs[0]] | np.less(*links.nodes[pairs])
            left, right = pairs[
                :, is_canonical & (compute_cosines(unit_vectors, pairs) >= min_cosine)
            ]
            is_first_block = (
                subspaces.first_block_within_budget(
                    unit_vectors[left] - unit_vectors[right]
                )
                == block
            )
            links.add(left[is_first_block], right[is_first_block])
    yield links.found()


def _range_join(
    left: np.ndarray, right: np.ndarray, budget: float
) -> Iterator[np.ndarray]:
    """Yield index pairs with a squared distance within `budget`, sweeping along the axis the tree splits last."""
    orders = [np.argsort(side[:, -1]) for side in (left, right)]
    left, right, radius = left[orders[0]], right[orders[1]], np.sqrt(budget)
    # Augment both sides so that a single matrix product gives the squared distances.
    left_aug = np.column_stack(
        [-2 * left, np.vecdot(left, left), np.ones(len(left))]
    ).astype(np.float32)
    right_aug = np.vstack(
        [right.T, np.ones(len(right)), np.vecdot(right, right)]
    ).astype(np.float32, order="C")
    chunk_rows = max(1, _PAIRS_PER_CHUNK // len(right))
    right_keys = right[:, -1].copy()
    for offset in range(0, len(left), chunk_rows):
        left_keys = left[offset : offset + chunk_rows, -1]
        start, end = np.searchsorted(
            right_keys, [left_keys[0] - radius, left_keys[-1] + radius]
        )
        in_range = _sparse_flatnonzero(
            left_aug[offset : offset + chunk_rows] @ right_aug[:, start:end]
            <= np.float32(budget)
        )
        for pair_offset in range(0, len(in_range), _CANDIDATES_PER_CHUNK):
            row, column = np.divmod(
                in_range[pair_offset : pair_offset + _CANDIDATES_PER_CHUNK], end - start
            )
            yield np.array([orders[0][offset + row], orders[1][start + column]])


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Equivalent to `np.flatnonzero`, but faster for sparse boolean masks."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return 8 * byte_indices[bit_indices >> 3] + (bit_indices & 7)
