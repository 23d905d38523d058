"""Tests for the Jaccard similarity join against a brute-force reference and its recall guarantee."""

import random
from itertools import combinations

import pytest

from playlake.llm import tasks
from playlake.llm.chosen_path import Search
from playlake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    generate_text,
    words_of,
)
from tests.support import assert_rows


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def counted(start: int, num_shingles: int) -> str:
    """Return a synthetic text with exactly `num_shingles` distinct shingles."""
    return " ".join(map(str, range(start, start + num_shingles + 4)))


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    tokenized = [words_of(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, min_id, count, doc_id == min_id)
        for doc_id, (min_id, count) in zip(
            ids, reference_connected_components(ids, edges)
        )
    ]


TEXTS = [
    *EDGE_CASE_TEXTS,
    "X",
    *(generate_text(seed, 60) for seed in range(30)),
    *(
        apply_random_edits(generate_text(100, 200), seed, seed % 4)
        for seed in range(40)
    ),
    *(f"{generate_text(101, 60)} {generate_text(seed, seed)}" for seed in range(1, 40)),
    *(counted(8 * step, 100) for step in range(12)),
    *(counted(1_000, size) for size in (79, 100)),
    *(counted(2_000, size) for size in (80, 100)),
    *(f"{generate_text(102, 30_000)} {suffix}" for suffix in ("one", "other")),
    *(
        f"{generate_text(103, 3_000)} {generate_text(seed, 3_000)}"
        for seed in (104, 105)
    ),
]
ROWS = list(zip(random.Random(0).sample(range(999), len(TEXTS)), TEXTS))
ROWS += [*[(-1, "a repeated row")] * 2, (None, "no id"), (None, "x")]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"small_bucket": 2},
        {"small_bucket": 8, "sets_per_task": 6, "shingles_per_tile": 4_000},
    ],
    ids=["small buckets", "split in tasks", "split by shuffles"],
)
def test_clusters_and_edges_match_brute_force(documents, monkeypatch, settings):
    if "sets_per_task" in settings:
        monkeypatch.setattr(tasks, "BROADCAST_ROWS", -1)
    assert_rows(
        jaccard_join(documents(ROWS), **settings).drop("digest"),
        *brute_force_clusters(ROWS),
    )


def test_meets_target_recall_at_similarity_threshold(documents):
    rows = [
        (2 * pair + side, counted(100 * pair, 40 + 10 * side))
        for pair in range(600)
        for side in (0, 1)
    ]
    assert (
        jaccard_join(documents(rows), recall=0.9).filter("NOT kept").count()
        >= 0.9 * 600
    )


def test_search_runs_increase_with_set_count_and_recall():
    cases = (0.9, 9), (0.9, 10**10), (0.999, 10**10)
    small, large, high_recall = (
        Search.for_recall(recall, 0.8, num_sets, 500) for recall, num_sets in cases
    )
    assert small.runs < large.runs < high_recall.runs and small.depth < large.depth
    with pytest.raises(ValueError, match="recall"):
        Search.for_recall(1, 0.8, 9, 500)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(documents):
    docs = documents(
        [
            (2, counted(0, 50)),
            *[(1, counted(0, 49))] * 2,
            (3, "alone"),
            (3, "same id"),
            (None, "no id"),
        ]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        (1, counted(0, 49)),
        (3, "alone"),
        (3, "same id"),
        (None, "no id"),
    )


def test_empty_input_returns_no_rows(documents):
    assert_rows(jaccard_join(documents([])))
