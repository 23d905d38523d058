"""Best-fit-decreasing bin packing with a segment tree (Ding et al., "Fewer truncations improve language modeling")."""

import numpy as np


class OpenBinTree:
    """Segment tree of open bins, indexed by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int) -> None:
        self.first_leaf = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.first_leaf)
        self.with_room: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_space: int) -> None:
        if free_space:
            self.with_room.setdefault(free_space, []).append(bin_id)
            self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits `size` and return its (bin_id, free_space), or None if no bin fits."""
        tree, node = self.tree, 1
        if tree[node] < size:
            return None
        while node < self.first_leaf:
            node = 2 * node + (tree[2 * node] < size)
        free_space = tree[node]
        bin_id = self.with_room[free_space].pop()
        if not self.with_room[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        tree = self.tree
        node = self.first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID. Sizes must be from 1 to `capacity`; ties are packed in input order."""
    order = np.argsort(-sizes, kind="stable")
    open_bins = OpenBinTree(capacity)
    num_bins = 0
    bin_ids = []
    for size in sizes[order].tolist():
        bin_id, free_space = open_bins.take_tightest(size) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        open_bins.add(bin_id, free_space - size)
        bin_ids.append(bin_id)
    assignments = np.empty(len(sizes), np.int64)
    assignments[order] = bin_ids
    return assignments
