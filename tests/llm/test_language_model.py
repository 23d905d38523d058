"""Tests for the n-gram model against a plain Python implementation of deleted interpolation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playlake.llm.language_model import CONTEXT_COUNT_BOUNDS, score_documents
from tests.comparison import assert_tables_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import assert_rows, collect_rows


def generate_markov_text(seed: int, length: int) -> str:
    """Generate synthetic text in which most words are determined by the previous two."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(length):
        word_ids.append(
            rng.randrange(12)
            if rng.random() < 0.3
            else (word_ids[-2] * 5 + word_ids[-1] + 1) % 12
        )
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids[2:])


def extract_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    tokens = [*["start of text"] * order, *words_of(text), "end of text"]
    return [
        [tuple(tokens[end - n + 1 : end + 1]) for n in range(1, order + 1)]
        for end in range(order, len(tokens))
    ]


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text, order)
        for ngram in token_ngrams
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_events(
    text: str | None, counts: Counter, vocab_size: int, order: int
) -> list[tuple[int, list[float]]]:
    events = []
    for ngrams in extract_ngrams(text, order):
        context_counts, bucket = [counts[*ngram[:-1], None] for ngram in ngrams], 0
        for context_count in context_counts[1:]:
            bucket = bucket * (len(CONTEXT_COUNT_BOUNDS) + 1) + sum(
                context_count >= bound for bound in CONTEXT_COUNT_BOUNDS
            )
        events.append(
            (
                bucket,
                [
                    1 / (vocab_size + 1),
                    *(counts[g] / max(c, 1) for g, c in zip(ngrams, context_counts)),
                ],
            )
        )
    return events


@pytest.mark.parametrize("order", [1, 3])
def test_scores_and_weights_match_reference(documents, order):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_markov_text(0, 6_000),
        *(generate_markov_text(seed, seed) for seed in range(60)),
        "unseen words",
    ]
    rows = [*zip(range(2, 999), texts), *[(1, "a repeated row")] * 2, (None, "w1 w2")]
    scored = score_documents(
        documents(rows),
        col("doc_id") % 5 == 0,
        order,
        tuning_folds=1,
        block_bytes=4_000,
    )

    train_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 5]
    counts = count_ngrams(train_texts, order)
    num_tokens = counts[None,]
    vocab_size = sum(len(ngram) == 1 for ngram in counts) - 1
    actual = {row[0]: row[1:] for row in collect_rows(scored.documents)}
    assert scored.documents.count() == len(rows)
    for doc_id, text in rows:
        unigram_counts = [counts[ngrams[0]] for ngrams in extract_ngrams(text, order)]
        baseline = sum(
            math.log10((count + 1) / (num_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        events = reference_events(text, counts, vocab_size, order)
        score = sum(
            math.log10(scored.weights[:, bucket] @ estimates)
            for bucket, estimates in events
        )
        expected = (
            doc_id is not None and doc_id % 5 == 0,
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
            num_tokens,
            baseline,
            score,
        )
        assert actual[doc_id][:-1] == pytest.approx(expected, rel=1e-9)

    leave_one_out = [
        e
        for text in train_texts
        for e in reference_events(
            text, counts - count_ngrams([text], order), vocab_size, order
        )
    ]
    log_likelihood = np.mean(
        [
            math.log(scored.weights[:, bucket] @ estimates)
            for bucket, estimates in leave_one_out
        ]
    )
    assert (
        scored.log_likelihoods[0]
        < log_likelihood
        == pytest.approx(scored.log_likelihoods[-1], abs=2e-3)
    )
    assert scored.weights.sum(axis=0) == pytest.approx(1)
    if order > 1:
        baseline, score = np.sum(
            [row[4:6] for row in actual.values() if row[0]], axis=0
        )
        assert score > 0.7 * baseline and not scored.weights[2:, 0].any()


def test_scores_are_zero_without_training_data(documents):
    assert_rows(
        score_documents(documents([(1, "a b")]), lit(True), 2).documents,
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
    )


def test_empty_input_returns_no_rows(documents):
    assert_rows(score_documents(documents([]), lit(False), 2).documents)


@pytest.mark.parametrize("max_fan_out", [3, 5], ids=["two relays", "one relay"])
def test_scores_are_independent_of_max_fan_out(frame, max_fan_out):
    texts = [*(generate_text(i % 70, 50) for i in range(100)), None, ""]
    docs = frame("doc_id long, text string", *enumerate(texts))
    held_out = col("doc_id") % 7 == 2
    options = {"order": 2, "block_bytes": 3_000, "shard_tokens": 250, "max_passes": 2}
    direct, relayed = (
        score_documents(docs, held_out, **options, **fan_out_option).documents.toArrow()
        for fan_out_option in ({}, {"max_fan_out": max_fan_out})
    )
    assert_tables_equal(relayed, direct)
