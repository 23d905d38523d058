"""Tests for tokenizer parity, bin packing against brute force, and token matrix round trips."""

import json
import random
import zlib
from collections import Counter
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playlake.llm import tokens
from playlake.llm.best_fit import best_fit_decreasing
from playlake.llm.packing import find_dominating_sets, pack_documents, pack_sizes
from playlake.llm.token_matrices import as_matrix, unpack_segments, write_token_matrices
from playlake.llm.tokens import Vocabulary, tokenize_and_split
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, collect_rows

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 30_000),
            *(generate_text(seed, seed % 70) for seed in range(150)),
        ]
    ),
    *[(900, "a repeated row")] * 3,
    (None, "no id"),
]
FRAGMENTS = (
    "",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "the",
    "É",
    "ß",
    "7",
    ".",
    ",!",
)
load_tokenizer = cache(Tokenizer.from_str)


def reference_token_ids(text: str | None, vocabulary: Vocabulary) -> list[int]:
    return [
        *load_tokenizer(vocabulary.definition)
        .encode(text or "", add_special_tokens=False)
        .ids,
        vocabulary.end_id,
    ]


def reference_pieces(
    rows: list[tuple], vocabulary: Vocabulary, capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = reference_token_ids(text, vocabulary)
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        pieces += [
            (doc_id, i, start, ids[start:end])
            for i, (start, end) in enumerate(pairwise(boundaries))
        ]
    return pieces


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> list[int]:
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    return [
        token
        for pieces in tokenize_and_split(iter([batch]), vocabulary, 16)
        for token in pieces.ids.tolist()
    ]


@cache
def fewest_bins(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    remaining_by_size = {
        size: sizes[:i] + sizes[i + 1 :] for i, size in enumerate(sizes)
    }
    bin_counts = (
        (size > room)
        + fewest_bins(remaining, capacity, (room if size <= room else capacity) - size)
        for size, remaining in remaining_by_size.items()
    )
    return min(bin_counts, default=0)


def test_per_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 5_000)
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 10_000)
    rng = random.Random(0)
    alphabet = [*FRAGMENTS * 100, *map(chr, range(0x900)), "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(8_000)),
    ]
    assert encode_texts(pa.array(texts), vocabulary) == [
        token for text in texts for token in reference_token_ids(text, vocabulary)
    ]


def test_custom_tokenizer_encodes_full_text_and_invalid_utf8_is_replaced(
    vocabulary, tmp_path
):
    lowercase_config = json.loads(vocabulary.definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(lowercase_config))
    # The 0xFF byte is deliberately injected; it is not valid UTF-8.
    texts = pa.array([b"Upper CASE", b"a \xff b"]).view(pa.string())
    for vocab in (Vocabulary.load(tmp_path / "lower.json", end_id=7), vocabulary):
        assert encode_texts(texts, vocab) == reference_token_ids(
            "Upper CASE", vocab
        ) + reference_token_ids("a � b", vocab)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16)), st.integers(16, 33))
def test_segment_tree_best_fit_matches_linear_scan(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        loads = [*(Counter(loads) - Counter([best_load])).elements(), best_load + size]
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes, int), capacity), sizes)
    ) == sorted(loads)


def test_fixing_dominating_sets_preserves_optimal_bin_count():
    rng, seen_set_sizes = random.Random(0), set()
    for _ in range(400):
        min_size = rng.randint(1, 9)
        sizes = sorted(
            rng.randint(min_size, rng.choice([14, 30]))
            for _ in range(rng.randint(1, 8))
        )
        fixed_bins = list(find_dominating_sets(sizes, 30))
        remaining = Counter(sizes) - Counter(
            size for items in fixed_bins for size in items
        )
        assert remaining.total() + sum(map(len, fixed_bins)) == len(sizes) and all(
            sum(items) <= 30 for items in fixed_bins
        )
        assert len(fixed_bins) + fewest_bins(
            tuple(sorted(remaining.elements())), 30
        ) == fewest_bins(tuple(sizes), 30)
        seen_set_sizes.update(map(len, fixed_bins))
    assert seen_set_sizes == {1, 2, 3}


def test_pack_sizes_applies_reduction_then_best_fit():
    bins, num_fixed = pack_sizes(np.array([100, 70, 30, 10, 10, 10, 10, 10]), 100)
    assert (bins.tolist(), num_fixed) == ([0, 1, 1, 2, 2, 2, 2, 2], 2)


@pytest.mark.parametrize("pieces_per_task", [100_000, 500])
def test_packs_each_piece_exactly_once_without_gaps(
    documents, vocabulary, pieces_per_task
):
    packed = collect_rows(
        pack_documents(documents(ROWS), vocabulary, 64, pieces_per_task=pieces_per_task)
    )
    expected = [
        (*piece, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece, ids in reference_pieces(ROWS, vocabulary, 64)
    ]
    assert Counter(row[:5] for row in packed) == Counter(expected)

    sequences = [
        list(rows)
        for _, rows in groupby(
            sorted(packed, key=lambda row: row[5:7]), lambda row: row[5]
        )
    ]
    for rows in sequences:
        end_offsets = np.cumsum([row[3] for row in rows])
        assert [row[6] for row in rows] == [0, *end_offsets[:-1]] and end_offsets[
            -1
        ] <= 64
    assert len(sequences) <= 1.01 * sum(row[3] for row in packed) / 64


def test_documents_round_trip_through_token_matrices(documents, vocabulary, tmp_path):
    stored = write_token_matrices(
        documents(ROWS), f"{tmp_path}/out", vocabulary, 48, pad_id=9
    )
    pieces = reference_pieces(ROWS, vocabulary, 48)
    expected = [
        (doc_id, start, np.array(ids, "<u2").tobytes())
        for doc_id, _, start, ids in pieces
    ]
    assert_rows(unpack_segments(stored), *expected)

    table = pq.read_table(tmp_path / "out")
    assert (
        len(set(table["sequence_id"].to_pylist()))
        == len(table)
        <= 1.01 * sum(len(ids) for *_, ids in expected) / 96
    )
    for batch in table.to_batches():
        matrices = as_matrix(batch), as_matrix(batch, "position_ids")
        for ids, positions, boundaries in zip(
            *matrices, batch["cu_seqlens"].to_pylist()
        ):
            expected_positions = [
                i for start, end in pairwise(boundaries) for i in range(end - start)
            ]
            assert positions.tolist() == expected_positions + [0] * (
                48 - len(expected_positions)
            ) and set(ids[len(expected_positions) :]) <= {9}


def test_token_ids_above_uint16_range_use_four_bytes(documents, vocabulary, tmp_path):
    stored = write_token_matrices(
        documents([(1, None)]), f"{tmp_path}/out", vocabulary, 3, pad_id=70_000
    )
    assert as_matrix(stored.toArrow().to_batches()[0]).tolist() == [[2, 70_000, 70_000]]


def test_empty_input_returns_no_rows(documents, vocabulary, tmp_path):
    assert_rows(pack_documents(documents([]), vocabulary))
    assert_rows(write_token_matrices(documents([]), f"{tmp_path}/out", vocabulary))
