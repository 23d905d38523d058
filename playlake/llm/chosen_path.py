"""Chosen Path candidate search (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join").

Each set is represented as a row of MinHash tokens. Every bucket samples 1/threshold columns on average and
partitions its sets by the token in each sampled column. Two similar sets therefore share one child bucket on
average, while dissimilar sets quickly separate. Small buckets are compared pairwise instead of being split further.

Buckets too large for one task are split by Spark, with one shuffle per level. The rest are split within a task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playlake.llm.arrays import from_bytes, run_start_mask, to_lists, column_to_numpy
from playlake.llm.classes import UnionFind
from playlake.llm.shingles import NUM_MINHASHES, SKETCH_BITS, Sketches
from playlake.llm.tasks import Batches, map_groups, store
from playlake.operators.joins import lookup_join
from playlake.scratch import MaterializedFrame

# The depth is chosen so that unrelated sets with this similarity (e.g. from a shared passage) end up in small buckets.
BACKGROUND_SIMILARITY = 0.3


@dataclass(frozen=True)
class Search:
    """Search parameters: bucket splitting limits, run count and minimum matching sketch columns per candidate pair."""

    branching: float
    small_bucket: int
    depth: int
    runs: int
    min_agreement: int

    @classmethod
    def for_recall(
        cls, recall: float, threshold: float, num_sets: int, small_bucket: int
    ) -> "Search":
        """Build a search with the fewest runs that achieve `recall` for pairs at `threshold`, even at maximum depth."""
        if not (0 < recall < 1 and 0.3 <= threshold <= 1):
            raise ValueError(
                "recall must lie between 0 and 1, and threshold from 0.3 to 1"
            )
        branching, miss_rate = 1 / threshold, 1 - recall
        background = min(BACKGROUND_SIMILARITY, threshold / 2)
        depth = max(
            1, math.ceil(math.log(max(1, num_sets / small_bucket), 1 / background))
        )
        agreement_cdf = np.cumsum(
            _agreement_pmf(threshold + (1 - threshold) / 2**SKETCH_BITS)
        )
        min_agreement = int(np.searchsorted(agreement_cdf, miss_rate / 4))

        # For each possible token match rate, compute the probability that the pair shares a leaf bucket in one run.
        match_rate, p_survive, (base_branches, p_extra) = (
            np.linspace(0, 1, NUM_MINHASHES + 1),
            1.0,
            divmod(branching, 1),
        )
        for _ in range(depth):
            p_survive = 1 - (1 - match_rate * p_survive) ** base_branches * (
                1 - p_extra * match_rate * p_survive
            )
        runs = next(
            n
            for n in count(1)
            if _agreement_pmf(threshold) @ (1 - p_survive) ** n <= 3 * miss_rate / 4
        )
        return cls(branching, small_bucket, depth, runs, min_agreement)


def _agreement_pmf(p_match: float) -> np.ndarray:
    """Return the binomial PMF of the number of matching sketch columns."""
    num_matches = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array([math.comb(NUM_MINHASHES, k) for k in num_matches], float)
    return (
        coefficients
        * p_match**num_matches
        * (1 - p_match) ** (NUM_MINHASHES - num_matches)
    )


def find_candidate_groups(
    sets: DataFrame, search: Search, seed: int, sets_per_task: int
) -> MaterializedFrame:
    """Group (node, tokens, sketch) rows into sorted `members` arrays so that every candidate pair shares a group.

    A bucket that still exceeds `sets_per_task` at maximum depth contains highly similar sets. It is hash-partitioned
    into parts of about that size, and each task compares one pair of parts.
    """
    levels = _split_buckets(sets, search, seed, sets_per_task)
    fits_in_task = col("size") <= sets_per_task
    leaves = reduce(
        DataFrame.union,
        [level.rows.filter(fits_in_task) for level in levels[:-1]],
        levels[-1].rows,
    )
    num_parts = ceil(col("size") / sets_per_task)
    replicated = lookup_join(
        leaves, sets.select("node", "sketch"), "node", "inner"
    ).select(
        "*",
        pmod(xxhash64("node"), num_parts).alias("part"),
        explode(sequence(lit(0), num_parts - 1)).alias("other"),
    )
    replicated = replicated.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    replicated = replicated.drop("size", "other")
    search_fn = partial(_search_bucket, search=search)
    candidates = map_groups(
        replicated, ["path", "low", "high"], search_fn, "members array<long>"
    ).distinct()
    groups = store(candidates, sum(level.measured["rows"] for level in levels))
    for level in levels:
        level.release()
    return groups


def _split_buckets(
    sets: DataFrame, search: Search, seed: int, sets_per_task: int
) -> list[MaterializedFrame]:
    """Return each level's (path, node, size, depth) rows, omitting singleton buckets. All runs are split together."""
    roots = array(*(xxhash64(lit(seed), lit(run)) for run in range(search.runs)))
    frontier = sets.select("node", "tokens", roots.alias("paths"))
    levels = []
    is_large = col("size") > sets_per_task
    while True:
        children = _assign_child_buckets(frontier, search.branching)
        bucket_sizes = (
            children.groupBy("path")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > 1)
        )
        level = lookup_join(children, bucket_sizes, "path", "inner").withColumn(
            "depth", lit(len(levels) + 1)
        )
        levels.append(store(level, large=count_if(is_large)))
        if len(levels) == search.depth or not levels[-1].measured["large"]:
            return levels
        paths_to_split = (
            levels[-1]
            .rows.filter(is_large)
            .groupBy("node")
            .agg(collect_list("path").alias("paths"))
        )
        frontier = store(frontier.drop("paths").join(paths_to_split, "node")).rows


def _assign_child_buckets(frontier: DataFrame, branching: float) -> DataFrame:
    """Assign sets to child buckets. Sampling depends only on the path, so it is consistent without a shuffle."""
    uniform_draw = pmod(xxhash64("parent"), lit(1 << 20)) / (1 << 20)
    branches = sequence(lit(1), floor(branching + uniform_draw))
    token_index = pmod(xxhash64("parent", "branch"), lit(NUM_MINHASHES)).cast("int")
    return (
        frontier.select("node", "tokens", explode("paths").alias("parent"))
        .select("*", explode(branches).alias("branch"))
        .select(
            "node",
            xxhash64("parent", "branch", get("tokens", token_index)).alias("path"),
        )
    )


def _search_bucket(bucket: pa.RecordBatch, search: Search) -> Batches:
    nodes = column_to_numpy(bucket["node"])
    sketch_data = from_bytes(bucket["sketch"], np.uint64)[0]
    order = np.argsort(nodes)
    forest = UnionFind(len(bucket))
    nodes = nodes[order]
    sketches = Sketches(sketch_data.reshape(len(bucket), -1)[order])
    indices = np.arange(len(bucket))
    if bucket["low"][0] != bucket["high"][0]:
        in_low_part = column_to_numpy(bucket["part"])[order] == bucket["low"][0].as_py()
        comparisons = [(indices[in_low_part], indices[~in_low_part])]
    elif len(bucket) <= search.small_bucket:
        comparisons = [(indices, None)]
    else:
        rng = np.random.default_rng(bucket["path"][0].as_py() % 2**64)
        leaves = _iter_leaf_buckets(
            sketches, indices, bucket["depth"][0].as_py(), search, rng
        )
        comparisons = ((members, None) for members in leaves)
    for left, right in comparisons:
        for pairs in sketches.agreeing_pairs(left, right, search.min_agreement):
            forest.link(*pairs)
            if not forest.root.any():
                break
    linked = np.flatnonzero(np.bincount(forest.root)[forest.root] > 1)
    if len(linked):
        linked = linked[np.argsort(forest.root[linked], kind="stable")]
        starts = np.flatnonzero(run_start_mask(forest.root[linked]))
        yield pa.record_batch(
            {"members": to_lists(nodes[linked], np.append(starts, len(linked)))}
        )


def _iter_leaf_buckets(
    sketches: Sketches,
    members: np.ndarray,
    depth: int,
    search: Search,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Split recursively on sketch bits within a task. Stop once most pairs match, as splitting no longer helps."""
    if (
        len(members) <= search.small_bucket
        or depth >= search.depth
        or sketches.agreement(*rng.choice(members, (2, 64))).mean()
        >= search.min_agreement
    ):
        yield members
        return
    for column in rng.integers(
        NUM_MINHASHES, size=int(search.branching + rng.random())
    ):
        tokens = sketches.tokens(members, int(column))
        for token in np.flatnonzero(np.bincount(tokens) > 1):
            yield from _iter_leaf_buckets(
                sketches, members[tokens == token], depth + 1, search, rng
            )
