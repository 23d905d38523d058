"""Iterative graph algorithms implemented as repeated joins.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a lost
executor to one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playlake.operators.joins import lookup_join
from playlake.scratch import MaterializedFrame, materialize, materialize_with_metrics
from playlake.session import get_shuffle_partitions

ROOTED = "rooted"
DANGLING = "dangling"
LOOP = "loop"

# A node's outgoing edges are split into shards of about this size.
LINKS_PER_SHARD = 100_000


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """Resolve (node, parent) rows, one per node, to their chain roots as (node, origin, depth, status).

    A chain is ROOTED if it ends in a null parent and DANGLING if it ends in a parent that does not exist.
    Uses pointer jumping, which doubles the distance covered in each iteration. Depths in a finite chain are
    contiguous, so once an iteration resolves no node, all remaining nodes are in or lead into a cycle (LOOP).
    """
    nodes = parents.select(col("node").alias("parent"), lit(True).alias("has_parent"))
    parent_exists = isnotnull("has_parent")
    unresolved_count = count_if(isnull("status"))
    pointers, metrics = materialize_with_metrics(
        lookup_join(parents, nodes, "parent").select(
            "node",
            when(parent_exists, col("parent")).otherwise(col("node")).alias("origin"),
            parent_exists.cast("long").alias("depth"),
            when(isnull("parent"), ROOTED)
            .when(~parent_exists, DANGLING)
            .alias("status"),
        ),
        unfinished=unresolved_count,
    )
    resolved = pointers.filter(isnotnull("status"))
    previous_count = None
    while metrics["unfinished"] not in (0, previous_count):
        previous_count = metrics["unfinished"]
        unresolved = pointers.filter(isnull("status"))
        next_hops = resolved.union(unresolved).toDF(
            "origin", "next_origin", "next_depth", "next_status"
        )
        next_pointers = lookup_join(unresolved, next_hops, "origin", "inner").select(
            "node",
            col("next_origin").alias("origin"),
            (col("depth") + col("next_depth")).alias("depth"),
            col("next_status").alias("status"),
        )
        pointers, metrics = materialize_with_metrics(
            next_pointers, unfinished=unresolved_count
        )
        resolved = resolved.union(pointers.filter(isnotnull("status")))
    loop_nodes = pointers.filter(isnull("status")).select(
        "node", lit(LOOP).alias("status")
    )
    return resolved.unionByName(loop_nodes, allowMissingColumns=True)


def connected_components(links: DataFrame, ordered_passes: int = 0) -> DataFrame:
    """Return (node, component) for each node connected to another by an undirected (src, dst) edge.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis"): each
    node merges into the minimum of its neighbourhood under a new random ordering per iteration. The graph
    shrinks by a constant fraction per iteration regardless of topology, even for long paths. `component` is
    the ID of one of the component's nodes.

    The first `ordered_passes` iterations order by node ID, which contracts a star centred on its smallest
    node in a single iteration.
    """
    remaining_edges = MaterializedFrame(
        _distinct_undirected_edges(links, "src", "dst"), links=F.count("*")
    )
    components = (
        links.sparkSession.createDataFrame([], remaining_edges.rows.schema)
        .toDF("node", "component")
        .limit(0)
    )
    mappings = []
    for seed in count():
        if not remaining_edges.measured["links"]:
            break
        links = remaining_edges.rows
        ranked_endpoints = (
            struct(
                lit(0) if seed < ordered_passes else xxhash64(endpoint, lit(seed)),
                col(endpoint).alias("id"),
            )
            for endpoint in ("src", "dst")
        )
        mapping = materialize(
            links.select(
                explode(array("src", "dst")).alias("node"),
                least(*ranked_endpoints).alias("first"),
            )
            .groupBy("node")
            .agg(F.min("first")["id"].alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            links = lookup_join(
                links, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
            )
        contracted_edges = MaterializedFrame(
            _distinct_undirected_edges(links, "new_src", "new_dst"), links=F.count("*")
        )
        remaining_edges.release()
        remaining_edges = contracted_edges

    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), "component"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (node, score) from distinct nodes and the (src, dst, weight) edges between them.

    Scores start uniform and always sum to 1; a node without outgoing edges distributes its score over all nodes.
    Edges are partitioned once and cached, with high-degree nodes split into several shards, so each iteration
    shuffles only the scores.
    """
    outgoing = links.groupBy("src").agg(
        F.sum("weight").alias("total_weight"),
        ceil(F.count("*") / LINKS_PER_SHARD).cast("int").alias("shards"),
    )
    nodes, metrics = materialize_with_metrics(
        nodes.join(outgoing, col("node") == col("src"), "left").select(
            "node", "total_weight", "shards"
        ),
        nodes=F.count("*"),
    )
    if not metrics["nodes"]:
        return nodes.select("node", lit(0.0).alias("score"))
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    shares = lookup_join(
        links, nodes.withColumnRenamed("node", "src"), "src", "inner"
    ).select(
        "src",
        pmod(xxhash64("dst"), "shards").cast("int").alias("shard"),
        "dst",
        (damping * col("weight") / col("total_weight")).alias("share"),
    )
    shares = (
        shares.repartition(num_partitions, "src", "shard")
        .sortWithinPartitions("src", "shard")
        .persist()
    )
    try:
        # A node's score is its incoming contributions plus `base_score`, an equal share of the undistributed mass.
        incoming, base_score = (
            nodes.select("node", "shards", lit(0.0).alias("received")),
            1 / metrics["nodes"],
        )
        previous = None
        for _ in range(iterations):
            current = MaterializedFrame(
                _propagate_scores(incoming, base_score, shares), total=F.sum("received")
            )
            if previous:
                previous.release()
            previous, incoming, base_score = (
                current,
                current.rows,
                (1 - current.measured["total"]) / metrics["nodes"],
            )
    finally:
        shares.unpersist()
    return incoming.select("node", (col("received") + base_score).alias("score"))


def _propagate_scores(
    incoming: DataFrame, base_score: float, shares: DataFrame
) -> DataFrame:
    """Run one PageRank iteration, summing the contributions from each node's incoming edges."""
    scores = incoming.select(
        col("node").alias("src"),
        explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
        (col("received") + base_score).alias("score"),
    )
    contributions = shares.join(scores, ["src", "shard"]).select(
        col("dst").alias("node"), (col("share") * col("score")).alias("received")
    )
    return (
        incoming.withColumn("received", lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("shards").alias("shards"), F.sum("received").alias("received"))
    )


def _distinct_undirected_edges(
    links: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    endpoints = least(src_col, dst_col).alias("src"), greatest(src_col, dst_col).alias(
        "dst"
    )
    return links.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
