"""Tests for subword features against plain Python and for the toxicity classifier on held-out documents."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from playlake.llm.queries import in_fold, toxicity_scores
from playlake.llm.subwords import LONGEST, SHORTEST, Bags
from playlake.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import assert_rows, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# These insults are made up for this test.
INSULTS = "zwyxhead", "quorvjerk", "xhulwitch"


def generate_toxic_text(seed: int, insult: str) -> str:
    return f"{generate_text(seed, 20)} {insult} {generate_text(seed + 5_000, 20)}"


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("abÉé🎧 \n", max_size=20)))
def test_bags_count_character_ngrams_with_word_boundary_markers(texts):
    bags = Bags.of(pa.array(texts, pa.string()))
    doc_indices, _, counts = bags.counts()
    for doc_index, text in enumerate(texts):
        marked_words = [f"<{word.lower()}>" for word in words_of(text)]
        lengths = range(SHORTEST, LONGEST + 1)
        ngrams = Counter(
            word[i : i + n]
            for word in marked_words
            for n in lengths
            for i in range(len(word) - n + 1)
        )
        assert (
            sorted(counts[doc_indices == doc_index]) == sorted(ngrams.values())
            and bags.sizes()[doc_index] == ngrams.total()
        )


def test_drop_toxic_detects_unseen_misspellings_and_preserves_clean_rows(
    documents, frame
):
    rng = random.Random(0)
    rows = [
        (
            n,
            (
                generate_toxic_text(n, rng.choice(INSULTS))
                if n % 6 == 0
                else generate_text(n, 40)
            ),
        )
        for n in range(900)
    ]
    labels = frame(
        LABELS_SCHEMA,
        *((n, int(n % 6 == 0)) for n in range(900)),
        (0, 0),
        (1, None),
        (None, 1),
        (5_000, 1),
    )
    model = train_toxicity_model(
        documents([*rows, rows[0], (None, None)]), labels, max_examples=600
    )
    assert np.linalg.norm(model.embeddings) > 0

    misspelt = [
        generate_toxic_text(1_000 + n, word)
        for n, word in enumerate(["ZWYXHEAAD", "qu0rvjerk", "xhulwitches!"])
    ]
    toxic_at_end = f"{generate_text(1, 5_000)} " + " ".join(INSULTS * 100)
    clean = [
        *EDGE_CASE_TEXTS,
        *(generate_text(2_000 + n, 40) for n in range(50)),
        "same",
        "same",
        generate_text(2, 50_000),
    ]
    docs = documents([(None, text) for text in (*misspelt, toxic_at_end, *clean)])
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert_rows(filtered.select("text"), *((text,) for text in clean))


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], 1 / 3), ([(1, 0)], 0.2), ([(1, 1)], 0.6)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    documents, frame, labelled, expected
):
    docs = documents([(1, "some text"), (2, None)])
    model = train_toxicity_model(docs, frame(LABELS_SCHEMA, *labelled))
    assert [
        score for (score,) in collect_rows(docs.select(model.score()))
    ] == pytest.approx([expected] * 2)


def test_empty_input_returns_no_rows(documents, frame):
    assert_rows(
        drop_toxic(
            documents([]),
            train_toxicity_model(documents([]), frame(LABELS_SCHEMA, (1, 1))),
        )
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped = labels.withColumn(
        "toxic", when(in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    scores = collect_rows(toxicity_scores(spark, sample_dir))
    assert_rows(toxicity_scores(spark, str(tmp_path)), *scores)

    true_labels = dict(collect_rows(labels.select("doc_id", "toxic")))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    eval_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in true_labels
    ]
    assert (
        sum(label != predicted for label, predicted in eval_pairs)
        <= sum(label for label, _ in eval_pairs) / 2
    )
