"""Tests for source mixing: target allocation, min-cost flow optimality and sampling against quotas."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from playlake.llm import mixing
from playlake.llm.flow import solve_min_cost_flow
from playlake.llm.mixing import apply_mix, allocate_capped_targets, mix_sources
from playlake.llm.queries import rotating_weights
from tests.llm.made_up import EDGE_CASE_TEXTS, words_of
from tests.support import assert_rows, collect_rows


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    assert allocate_capped_targets([1, 2, 3, 0], [500, 42, 6, 500], 120) == [
        72,
        42,
        6,
        0,
    ]
    assert allocate_capped_targets([1, 1], [3, 0], 100) == [3, 0]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_targets([-1], [1], 1)


def test_min_cost_flow_matches_brute_force_optimum():
    rng = random.Random(0)
    patterns = [[0], [0, 1], [1, 2], [0, 2]]
    arcs = [
        (pattern, source)
        for pattern, sources in enumerate(patterns)
        for source in sources
    ]

    def score_flow(arc_flows: list[int]) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, arc_flows):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * size for p, size in enumerate(sizes)) or any(
            inflow[s] > q for s, q in enumerate(quotas)
        ):
            return -1, 0
        return outflow.total(), -sum(
            (token // sizes[p] + 1) ** 2 for p in outflow for token in range(outflow[p])
        )

    for _ in range(25):
        sizes, quotas = [rng.randint(0, 2) for _ in patterns], [
            rng.randint(0, 3) for _ in range(3)
        ]
        flow = solve_min_cost_flow(patterns, sizes, quotas, max_epochs=2)
        best_score = max(
            map(score_flow, product(*(range(quotas[source] + 1) for _, source in arcs)))
        )
        assert (
            score_flow([flow[pattern][source] for pattern, source in arcs])
            == best_score
        )


def test_mix_approximates_source_targets_regardless_of_partitioning(
    documents, monkeypatch
):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_SLICE", (150, 500))
    rng = random.Random(0)
    sources = ["B"] * 400 + ["a"] * 150 + ["é"] * 5 + [None] * 60
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        *((None, text, "B") for text in EDGE_CASE_TEXTS),
        (900, "w " * 20_000, "B"),
        *[(901, "a repeated row", "é")] * 2,
    ]
    mix = mix_sources(documents(rows), rotating_weights)
    assert_rows(
        mix_sources(documents(rows[::-1]).repartition(3), rotating_weights),
        *collect_rows(mix),
    )

    mix_pdf = mix.toArrow().to_pandas()
    assert sorted(mix_pdf["size"]) == sorted(len(words_of(text)) for _, text, _ in rows)
    assert (
        mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]
    ).all() and mix_pdf.copies.max() == 3
    aggregations = {
        "size": "sum",
        "source_size": "max",
        "target": "max",
        "taken": "sum",
    }
    totals = mix_pdf.groupby("source", dropna=False).agg(aggregations)
    assert list(totals.target) == allocate_capped_targets(
        [1, 2, 3, 1], list(3 * totals["size"]), int(totals["size"].sum())
    )
    assert list(totals.taken) == pytest.approx(list(totals.target), rel=0.02)
    assert totals["size"].equals(totals.source_size)


def test_assigns_shared_documents_to_avoid_upsampling(cluttered):
    memberships = (
        [["large"]] * 60
        + [["small", "large", "small"]] * 20
        + [["small"]] * 10
        + [[], None]
    )
    rows = [(doc_id, "w", tags) for doc_id, tags in enumerate(memberships)]
    docs = cluttered("doc_id long, text string, tags array<string>", rows)
    mix = mix_sources(docs, {"large": 1, "small": 1}, "tags", total=60)
    totals = mix.groupBy("source").agg(F.sum("taken"), F.max("copies"))
    assert_rows(totals, ("large", 30, 1), ("small", 30, 1), (None, 0, 0))
    assert apply_mix(docs, mix).select("doc_id").distinct().count() == 60
    with pytest.raises(ValueError, match="sets of sources"):
        mix_sources(docs, {}, "tags", max_patterns=3)


def test_apply_mix_replicates_and_drops_full_rows(documents):
    docs = documents(
        [
            (1, "a b", "up"),
            (1, "a b", "up"),
            (None, "c d", "up"),
            (2, "e " * 12, "out"),
            (3, None, "up"),
        ]
    )
    mixed = apply_mix(docs, mix_sources(docs, {"up": 1}))
    assert mixed.columns == docs.columns
    assert_rows(
        mixed.select("doc_id", "_copy"), *[(1, "extra")] * 6, *[(None, "extra")] * 3
    )


def test_empty_input_returns_no_rows(documents):
    assert_rows(apply_mix(documents([]), mix_sources(documents([]), rotating_weights)))
