"""Tests for the array, word and task helpers, using plain Python as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playlake.llm import tasks
from playlake.llm.arrays import deflate, distinct_hashes, inflate
from playlake.llm.classes import UnionFind
from playlake.llm.tasks import broadcast_if_small, map_groups, rebatch_by_bytes, store
from playlake.llm.words import Words
from tests.llm.made_up import reference_connected_components, words_of
from tests.support import assert_rows, get_physical_plan

many_examples = settings(max_examples=200)


@many_examples
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_integers_round_trip_through_compression_and_deduplication(numbers):
    values = np.array(numbers, np.uint64)
    distinct, inverse = distinct_hashes(values)
    assert inflate(deflate(values)).tolist() == distinct[inverse].tolist() == numbers
    assert distinct.tolist() == sorted(set(numbers))


@many_examples
@given(st.lists(st.none() | st.text("aAé \n\x0b\x00 ", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["left out", *texts], pa.string())[1:])
    expected = list(map(words_of, texts))
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@many_examples
@given(st.lists(st.lists(st.none() | st.text("a", max_size=300), max_size=9)))
def test_rebatch_by_bytes_bounds_batch_size_and_preserves_rows(batches):
    rebatched = list(
        rebatch_by_bytes(
            (
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ),
            "text",
            200,
        )
    )
    assert [text for batch in rebatched for text in batch["text"].to_pylist()] == sum(
        batches, []
    )
    assert all(
        sum(len(text or "") for text in batch["text"].to_pylist()[:-1]) < 200
        for batch in rebatched
    )


@many_examples
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(30)
    for edge_batch in np.array_split(np.array(edges), 2):
        union_find.link(*edge_batch.T)
    assert union_find.root.tolist() == [
        min_id for min_id, _ in reference_connected_components(list(range(30)), edges)
    ]


def test_map_groups_reassembles_groups_that_span_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(100).selectExpr("id % 3 AS a", "id % 2 AS b")
    sizes = map_groups(
        df,
        ["a", "b"],
        lambda group: [pa.record_batch({"size": [len(group)]})],
        "size long",
    )
    assert_rows(sizes, *[(17,)] * 4, *[(16,)] * 2)


def test_broadcast_if_small_respects_row_threshold(spark, monkeypatch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored = store(spark.range(10))
    assert "Broadcast" in get_physical_plan(
        spark.range(99).join(broadcast_if_small(stored), "id")
    )
    monkeypatch.setattr(tasks, "BROADCAST_ROWS", 9)
    assert "Broadcast" not in get_physical_plan(
        spark.range(99).join(broadcast_if_small(stored), "id")
    )
