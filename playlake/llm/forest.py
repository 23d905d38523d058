"""Maximum inner product search (MIPS) over a random projection forest, using one priority queue for all trees."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from playlake.llm.vectors import Tree, l2_normalize


@dataclass(frozen=True)
class ProjectionForest:
    """A random projection forest. Leaf IDs are unique across trees, and `scale` is the maximum vector norm.

    An extra coordinate lifts all vectors onto the unit sphere, which reduces MIPS to nearest neighbor search
    (Bachrach et al., "Speeding up the Xbox recommender system using a Euclidean transformation").
    """

    trees: list[Tree]
    width: int
    scale: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, scale: float, trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        rng = np.random.default_rng(seed)
        forest = cls([], sample.shape[1], scale)

        def choose_split_normal(points: np.ndarray, _: int) -> np.ndarray:
            point_a, point_b = points[rng.choice(len(points), 2, replace=False)]
            direction = (
                point_a - point_b
                if (point_a != point_b).any()
                else rng.normal(size=len(point_a))
            )
            return l2_normalize(direction[None])[0]

        lifted = forest._lift(sample)
        forest.trees.extend(
            Tree.fit(lifted, depth, choose_split_normal) for _ in range(trees)
        )
        return forest

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in every tree."""
        lifted = self._lift(vectors)
        return np.column_stack(
            [
                tree_id * tree.cells + tree.cell_of(lifted)
                for tree_id, tree in enumerate(self.trees)
            ]
        )

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf IDs of all trees in best-first order.

        The priority queue holds unexplored branches. A branch's cost is the sum of squared margins over the
        ancestor hyperplanes that separate it from the query.
        """
        point = np.append(l2_normalize(query[None])[0], 0).astype(np.float32)
        queue = [(0.0, tree_id, 1) for tree_id in range(len(self.trees))]
        num_leaves = self.trees[0].cells
        while queue:
            cost, tree_id, node = heappop(queue)
            normals = self.trees[tree_id].normals
            offsets = self.trees[tree_id].offsets
            while node < num_leaves:
                margin = float(normals[node].dot(point)) - offsets.item(node)
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree_id, node ^ 1))
            yield tree_id * num_leaves + node - num_leaves

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.scale
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
        )
