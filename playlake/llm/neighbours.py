"""Approximate nearest neighbour search by inner product, with the probe count calibrated to a target recall."""

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    hypot,
    isnotnull,
    lit,
    row_number,
    size,
    xxhash64,
)

from playlake.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    matrix_to_lists,
    to_lists,
    column_to_numpy,
)
from playlake.llm.forest import ProjectionForest
from playlake.llm.tasks import Batches, map_groups, store
from playlake.llm.vectors import (
    as_matrix,
    choose_tree_depth,
    collect_sample,
    fingerprint,
    is_valid_embedding,
    cogroup_by_cell,
)

logger = logging.getLogger(__name__)

_PARTIAL_RESULTS_SCHEMA = (
    "query long, query_id long, vec_ids array<long>, scores array<double>"
)
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double, query long"
_PAIRS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The ranked neighbours, the number of leaves probed per query, and the recall measured on the trial queries."""

    rows: DataFrame
    leaves_per_query: int
    trial_recall: float


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.95,
    trees: int = 16,
    sample_size: int = 32_768,
    trial_queries: int = 256,
    rows_per_task: int = 8_192,
    seed: int = 0,
) -> NeighbourSearchResult:
    """Find the approximate `k` nearest neighbours of each query, excluding its own id.

    The output columns are query_id, rank (1-based), vec_id and score. Ties are broken by the smaller id.

    A `ProjectionForest` is fitted on at most `sample_size` vectors, and all vectors are indexed into its leaves.
    Brute-force ground truth for up to `trial_queries` queries determines how many leaves must be probed from the
    forest's shared queue to reach `recall`. Every query probes that many, and the candidates are reranked by exact
    inner product in double precision.

    Both DataFrames must have `vec_id` and `embedding`. Rows with a null id are ignored, as are vectors that are
    null, empty or zero or have a null or infinite component. Shorter vectors are zero-padded. Rows are
    deduplicated, and an id with multiple vectors gets its best score. A query with fewer than `k` other rows
    returns all of them, and the result is empty if either input is.
    """
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    width = F.max(size("embedding"))
    # Only the smallest ids among identical vectors can be returned, so cap each group of duplicates to avoid skew.
    duplicate_window = Window.partitionBy(fingerprint()).orderBy("vec_id")
    eligible_df = (
        _select_valid_vectors(embeddings)
        .withColumn("copy", row_number().over(duplicate_window))
        .filter(col("copy") <= k + 1)
    )
    stored_items = store(eligible_df.drop("copy"), width=width, scale=F.max(norm))
    stored_queries = store(_select_valid_vectors(queries), width=width)
    if not (stored_items.measured["rows"] and stored_queries.measured["rows"]):
        return NeighbourSearchResult(
            embeddings.sparkSession.createDataFrame([], _RANKED_SCHEMA).drop("query"),
            0,
            1.0,
        )

    width = max(stored_items.measured["width"], stored_queries.measured["width"])
    sample = as_matrix(
        collect_sample(stored_items, sample_size, "key")["embedding"], width
    )
    leaf_size = max(4 * math.sqrt(stored_items.measured["rows"]), 4 * k)
    depth = choose_tree_depth(stored_items.measured["rows"] / leaf_size, len(sample))
    forest = ProjectionForest.fit(
        sample, stored_items.measured["scale"], trees, depth, seed
    )

    required_probes = _count_required_probes(
        forest,
        stored_items.rows,
        collect_sample(stored_queries, trial_queries, "key"),
        k,
    )
    num_probes = max(trees, int(np.quantile(required_probes, recall, method="higher")))
    trial_recall = float(np.mean(required_probes <= num_probes))
    logger.info(
        "%d of %d leaves per query give a recall of %.3f on the trial",
        num_probes,
        trees << depth,
        trial_recall,
    )

    indexed_items, routed_queries = (
        store(df.mapInArrow(assign_cells, f"{df.schema.toDDL()}, cells array<long>"))
        for df, assign_cells in (
            (stored_items.rows, partial(_file, forest=forest)),
            (
                stored_queries.rows,
                partial(_route_queries, forest=forest, leaves=num_probes),
            ),
        )
    )
    partial_results = cogroup_by_cell(
        indexed_items.rows,
        routed_queries.rows,
        rows_per_task,
        partial(_rerank, width=width, k=k),
        _PARTIAL_RESULTS_SCHEMA,
    )
    return NeighbourSearchResult(
        _merge_top_k(partial_results, k).drop("query"), num_probes, trial_recall
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.select(col("vec_id").cast("long"), "embedding").filter(
        isnotnull("vec_id") & is_valid_embedding()
    )
    return valid_df.distinct().withColumn("key", xxhash64("vec_id", "embedding"))


def _count_required_probes(
    forest: ProjectionForest, items: DataFrame, trial_batch: pa.RecordBatch, k: int
) -> np.ndarray:
    """Return the number of leaf probes needed to find each true neighbour of the trial queries."""

    def brute_force_top_k(batches: Batches) -> Batches:
        """Keep a running top-k across batches so that each task emits one result list per query."""
        top_items, results = [], []
        for batch in batches:
            candidates = pa.concat_batches([*top_items, batch])
            results = list(_rerank(candidates, trial_batch, forest.width, k))
            ids = np.concatenate(
                [from_lists(result["vec_ids"])[0] for result in results]
            )
            top_items = [
                candidates.filter(np.isin(column_to_numpy(candidates["vec_id"]), ids))
            ]
        yield from results

    # Small enough to broadcast: at most `k` rows per trial query.
    ground_truth_df = broadcast(
        store(
            _merge_top_k(
                items.mapInArrow(brute_force_top_k, _PARTIAL_RESULTS_SCHEMA), k
            ).select("query", "vec_id")
        ).rows
    )
    neighbours = (
        items.join(ground_truth_df, "vec_id").select("query", "embedding").toArrow()
    )
    neighbour_leaves = forest.leaves_of(
        as_matrix(neighbours["embedding"].combine_chunks(), forest.width)
    )
    query_keys = neighbours["query"].to_numpy()
    required_probes = []
    for key, query in zip(
        column_to_numpy(trial_batch["key"]),
        as_matrix(trial_batch["embedding"], forest.width),
    ):
        missing = list(map(set, neighbour_leaves[query_keys == key].tolist()))
        for num_probes, leaf in enumerate(forest.search(query), 1):
            if not missing:
                break
            required_probes += [num_probes] * sum(leaf in leaves for leaves in missing)
            missing = [leaves for leaves in missing if leaf not in leaves]
    return np.array(required_probes or [1])


def _file(batches: Batches, forest: ProjectionForest) -> Batches:
    for batch in batches:
        leaves = forest.leaves_of(as_matrix(batch["embedding"], forest.width))
        yield batch.append_column("cells", matrix_to_lists(leaves))


def _route_queries(batches: Batches, forest: ProjectionForest, leaves: int) -> Batches:
    for batch in batches:
        probed_leaves = [
            list(islice(forest.search(query), leaves))
            for query in as_matrix(batch["embedding"], forest.width)
        ]
        yield batch.append_column(
            "cells", pa.array(probed_leaves, pa.list_(pa.int64()))
        )


def _rerank(
    items: pa.RecordBatch, queries: pa.RecordBatch, width: int, k: int
) -> Batches:
    """Yield the top `k` items for each query by exact inner product."""
    item_ids = column_to_numpy(items["vec_id"])
    item_matrix = as_matrix(items["embedding"], width)
    # Keep extra candidates, since an id with multiple vectors can appear more than once. The final merge deduplicates.
    limit = min(len(items), k + len(items) - len(set(item_ids.tolist())))
    chunk_size = max(1, _PAIRS_PER_CHUNK // len(items))
    max_abs_value = np.abs(item_matrix).max()
    for start in range(0, len(queries), chunk_size):
        query_chunk = queries.slice(start, chunk_size)
        query_matrix = as_matrix(query_chunk["embedding"], width)
        is_different_id = column_to_numpy(query_chunk["vec_id"])[:, None] != item_ids
        approx_scores = np.where(is_different_id, query_matrix @ item_matrix.T, -np.inf)
        # Matmul rounding depends on position, so rescore everything near or above the cutoff in a fixed summation order.
        cutoff = np.partition(approx_scores, -limit, axis=1)[
            :, -limit
        ] - 1e-12 * max_abs_value * np.abs(query_matrix).sum(axis=1)
        query_idx, item_idx = np.nonzero(
            is_different_id & (approx_scores >= cutoff[:, None])
        )
        scores = (query_matrix[query_idx] * item_matrix[item_idx]).sum(axis=1)
        order = np.lexsort((item_ids[item_idx], -scores, query_idx))
        counts = np.bincount(query_idx, minlength=len(query_chunk))
        top_idx = order[concat_ranges(0, counts) < limit]
        offsets = lengths_to_offsets(counts.clip(max=limit))
        yield pa.record_batch(
            {
                "query": query_chunk["key"],
                "query_id": query_chunk["vec_id"],
                "vec_ids": to_lists(item_ids[item_idx[top_idx]], offsets),
                "scores": to_lists(scores[top_idx], offsets),
            }
        )


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results, one per partition of each probed leaf, into its overall top `k`."""

    def merge(batch: pa.RecordBatch) -> Batches:
        (ids, _), (scores, _) = from_lists(batch["vec_ids"]), from_lists(
            batch["scores"]
        )
        order = np.lexsort((-scores, ids))
        order = order[run_start_mask(ids[order])]
        top_idx = order[np.argsort(-scores[order], kind="stable")[:k]]
        yield pa.record_batch(
            {
                "query_id": pa.repeat(batch["query_id"][0], len(top_idx)),
                "rank": np.arange(1, len(top_idx) + 1, dtype=np.int32),
                "vec_id": ids[top_idx],
                "score": scores[top_idx],
                "query": pa.repeat(batch["query"][0], len(top_idx)),
            }
        )

    return map_groups(partial_results, ["query"], merge, _RANKED_SCHEMA)
