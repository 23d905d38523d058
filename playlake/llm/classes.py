"""Assign each row a duplicate class and link count from the similarity links between deduplicated rows.

Exact duplicates collapse into one node, so they need no pairwise comparisons. Instead of emitting every link,
comparison tasks emit a spanning forest and the number of rows linked to each node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    first,
    isnotnull,
    monotonically_increasing_id,
    zeroifnull,
)

from playlake.llm.arrays import column_to_numpy
from playlake.llm.tasks import broadcast_if_small, store
from playlake.operators.graph import connected_components
from playlake.operators.joins import lookup_join
from playlake.scratch import MaterializedFrame

LINKS_SCHEMA = "node long, links long, root long"


def deduplicate_by_fingerprint(rows: DataFrame) -> MaterializedFrame:
    """Reduce (id, fingerprint, ...) rows to one per fingerprint, with its `node`, `first_id` and number of `copies`."""
    content_cols = (
        first(name).alias(name)
        for name in rows.columns
        if name not in ("id", "fingerprint")
    )
    nodes = rows.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"), count("*").alias("copies"), *content_cols
    )
    return store(nodes.withColumn("node", monotonically_increasing_id()))


class UnionFind:
    """Vectorized union-find over the indices 0 to `size` - 1. The root of each tree is its smallest index."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self.root
        while (is_disjoint := root[left] != root[right]).any():
            left = root[left[is_disjoint]]
            right = root[right[is_disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
        self.root = root


class LinkAccumulator:
    """Accumulates the links between one task's (node, copies) rows. Each link must be added exactly once."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.nodes = column_to_numpy(rows["node"])
        self.copies = column_to_numpy(rows["copies"])
        self.forest = UnionFind(len(rows))
        self.counts = np.zeros(len(rows), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self.counts, left, self.copies[right])
        np.add.at(self.counts, right, self.copies[left])
        self.forest.link(left, right)

    def found(self) -> pa.RecordBatch:
        min_nodes = self.nodes.copy()
        linked = np.flatnonzero(self.counts)
        np.minimum.at(min_nodes, self.forest.root, self.nodes)
        roots = min_nodes[self.forest.root[linked]]
        return pa.record_batch(
            {"node": self.nodes[linked], "links": self.counts[linked], "root": roots}
        )


def assign_duplicate_classes(
    rows: DataFrame, nodes: MaterializedFrame, task_links: DataFrame
) -> DataFrame:
    """Add `n_links` and `class_id` (the smallest ID in the connected component) to (id, fingerprint, ...) rows.

    `nodes` comes from `deduplicate_by_fingerprint` and `task_links` from the comparison tasks. Exact duplicates
    count as linked to each other.
    """
    per_node = task_links.groupBy("node").agg(
        F.sum("links").alias("links"), collect_set("root").alias("roots")
    )
    linked = store(per_node, nodes.measured["rows"]).rows.withColumn(
        "root", array_min("roots")
    )
    # Only trees that share a node with another task's tree still need to be merged.
    components = connected_components(
        linked.selectExpr("root AS src", "explode(roots) AS dst"), ordered_passes=2
    )
    links = lookup_join(
        linked.drop("roots"), components.withColumnRenamed("node", "root"), "root"
    )
    matched = lookup_join(nodes.rows, links, "node").filter(
        (col("copies") > 1) | isnotnull("links")
    )
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    component = coalesce("component", "root", "node").alias("component")
    matched = store(
        matched.select("fingerprint", "first_id", n_links, component),
        nodes.measured["rows"],
    ).rows
    labeled = lookup_join(
        matched,
        matched.groupBy("component").agg(F.min("first_id").alias("class_id")),
        "component",
    )
    classes = store(
        labeled.select("fingerprint", "n_links", "class_id"), nodes.measured["rows"]
    )
    return rows.join(broadcast_if_small(classes), "fingerprint", "left").withColumns(
        {"n_links": zeroifnull("n_links"), "class_id": coalesce("class_id", "id")}
    )
