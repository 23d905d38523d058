"""Tests for the iterative graph algorithms against brute-force reference implementations."""

import random
from collections import Counter

import pytest

from playlake.marts.networks import track_transition_rank
from playlake.operators import graph
from tests.comparison import run_sql
from tests.support import assert_rows, collect_rows


def reference_page_rank(nodes: set, edges: list[tuple], iterations: int) -> dict:
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weights.keys()) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_find_chain_roots_handles_long_chains_dangling_parents_and_cycles(frame):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    invalid_edges = [
        (100, 999),
        (101, 100),
        (200, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 300),
    ]
    assert_rows(
        graph.find_chain_roots(frame("node long, parent long", *chain, *invalid_edges)),
        *((node, 0, node, graph.ROOTED) for node in range(70)),
        (100, 100, 0, graph.DANGLING),
        (101, 100, 1, graph.DANGLING),
        *((node, None, None, graph.LOOP) for node in (200, 300, 301, 302, 303)),
    )


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    actual = {}
    for node, component in collect_rows(
        graph.connected_components(frame("src long, dst long", *edges, (5000, 5000)))
    ):
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_page_rank_matches_reference_when_hub_is_sharded(frame, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 4)
    edges = [(0, node, node) for node in range(1, 30)] + [
        (node, 0, 1) for node in range(1, 10)
    ]
    nodes_df = frame("node long", *((node,) for node in range(31)))
    scores_df = graph.page_rank(
        nodes_df, frame("src long, dst long, weight long", *edges), iterations=7
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        reference_page_rank(set(range(31)), edges, 7), rel=1e-9
    )


def test_track_transition_rank_matches_reference_page_rank(spark, data_dir):
    transitions = run_sql(
        """
        WITH plays AS (
            SELECT DISTINCT ON (stream_id) * FROM fact_stream ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC
        )
        SELECT CASE WHEN stream_timestamp < lag(stream_timestamp) OVER in_order + INTERVAL 30 MINUTE
                    THEN nullif(lag(track_id) OVER in_order, track_id) END AS came_from, track_id
        FROM plays WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND stream_timestamp IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_id ORDER BY stream_timestamp, stream_id)
        """,
        data_dir,
    ).to_pylist()
    edges = [
        (row["came_from"], row["track_id"], 1)
        for row in transitions
        if row["came_from"] is not None
    ]
    expected = reference_page_rank({row["track_id"] for row in transitions}, edges, 20)
    assert dict(collect_rows(track_transition_rank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-9
    )
