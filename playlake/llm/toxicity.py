"""A toxicity classifier: mean-pooled subword embeddings and a linear softmax layer, trained jointly.

This is the model from Joulin et al., "Bag of tricks for efficient text classification". An out-of-vocabulary word,
such as a misspelt insult, still shares most of its character n-grams, and hence their embeddings, with known words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)

from playlake.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    to_lists,
    column_to_numpy,
)
from playlake.llm.subwords import BUCKET_BITS, Bags
from playlake.llm.tasks import (
    MAX_CHUNK_BYTES,
    Batches,
    broadcast_if_small,
    limit_arrow_batches,
    rebatch_by_bytes,
    sample,
    store,
)

# Minimum G statistic against the label for an n-gram to get an embedding. About 1 in 2,000 reach it by chance.
MIN_SIGNIFICANCE = 12.0


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights. `embeddings` has one row per entry of the sorted `buckets`; other n-grams embed to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Null and blank texts score like a text of unknown words."""
        # The layers are linear, so the output layer can be applied to each embedding before averaging.
        buckets = self.buckets
        margins = np.diff(self.embeddings @ self.output)[:, 0]
        intercept = np.diff(self.bias)[0]

        def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(1 << BUCKET_BITS, np.float32)
            weights[buckets] = margins
            for texts in text_batches:
                bags = (
                    Bags.of(batch["text"])
                    for batch in rebatch_by_bytes(
                        iter([pa.record_batch({"text": texts})]), "text"
                    )
                )
                means = [
                    bag.totals(weights) / np.maximum(bag.sizes(), 1) for bag in bags
                ]
                yield pa.array(_sigmoid(np.concatenate([[], *means]) + intercept))

        return arrow_udf(toxicity, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_subwords: int = 4_096,
    dimensions: int = 8,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a seeded sample of at most `max_examples` documents that appear in `labels` (doc_id, toxic).

    Spark counts the sample's n-grams and selects the `max_subwords` most discriminative. Only their per-example
    frequencies are collected to the driver, where the embeddings and softmax layer are fitted jointly with Adam.

    Null labels and labels with a null or unknown id are ignored. An id or text with conflicting labels is treated
    as toxic, and texts are deduplicated. If either class has no examples, every text scores the smoothed fraction
    of toxic examples, which is below 0.5 for an empty training set.
    """
    limit_arrow_batches(docs.sparkSession)
    valid_labels_df = labels.filter(isnotnull("toxic")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = store(
        sample(store(doc_labels_df), max_examples, lit(seed), "doc_id")
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    examples = store(
        texts_df.groupBy("text").agg(F.max("toxic").alias("toxic")),
        toxic=count_if("toxic"),
    )
    class_counts = np.array(
        [
            examples.measured["rows"] - examples.measured["toxic"],
            examples.measured["toxic"],
        ]
    )

    buckets, scores = _select_informative_subwords(
        examples.rows, class_counts, max_subwords
    )
    schema = "key long, toxic boolean, subwords array<int>, shares array<float>"
    keyed_df = examples.rows.withColumn("key", xxhash64("text"))
    features = (
        keyed_df.mapInArrow(partial(_compute_term_frequencies, buckets=buckets), schema)
        .toArrow()
        .sort_by("key")
    )
    examples.release()

    output = np.random.default_rng(seed).normal(size=(dimensions, 2))
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), dimensions)),
        output,
        np.log(class_counts + [1.0, 0.5]),
    )
    if len(buckets):
        _fit(model, features, scores / scores.max(), steps)
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` scoring below `threshold`, with all columns. Duplicate rows are treated identically."""
    return docs.filter(model.score() < threshold)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference between the logits."""
    return np.exp(-np.logaddexp(0, -margins))


def _select_informative_subwords(
    examples: DataFrame, class_counts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-scoring buckets and their scores, sorted by bucket.

    The score is the absolute log odds ratio minus its standard error.
    """
    if not class_counts.all():
        return np.zeros(0, np.int64), np.zeros(0)
    (num_clean, num_toxic), total = class_counts.tolist(), int(class_counts.sum())
    partial_counts_df = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    )
    counts_df = partial_counts_df.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("clean") + col("toxic")
    observed = [
        col("toxic"),
        num_toxic - col("toxic"),
        col("clean"),
        num_clean - col("clean"),
    ]
    expected = [
        count * size / total
        for size in (num_toxic, num_clean)
        for count in (doc_freq, total - doc_freq)
    ]
    g_statistic = 2 * sum(
        when(o > 0, o * log(o / e)).otherwise(0) for o, e in zip(observed, expected)
    )
    a, b, c, d = (count + 0.5 for count in observed)
    score = F.abs(log(a * d / (b * c))) - sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    significant_df = counts_df.filter((g_statistic >= MIN_SIGNIFICANCE) & (score > 0))
    scored_df = significant_df.select("bucket", score.alias("evidence"))
    top_buckets = (
        scored_df.orderBy(desc("evidence"), "bucket")
        .limit(limit)
        .toArrow()
        .sort_by("bucket")
    )
    return top_buckets["bucket"].to_numpy(), top_buckets["evidence"].to_numpy()


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count the clean and toxic texts containing each bucket within one partition."""
    counts = np.zeros(2 << BUCKET_BITS, np.int32)
    # Use smaller batches because expanding every n-gram takes about 100 bytes per character.
    for batch in rebatch_by_bytes(batches, "text", MAX_CHUNK_BYTES // 4):
        text_indices, bucket_ids, _ = Bags.of(batch["text"]).counts()
        np.add.at(
            counts,
            2 * bucket_ids + column_to_numpy(batch["toxic"])[text_indices],
            np.int32(1),
        )
    seen = np.flatnonzero(counts.view(np.int64))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[2 * seen], "toxic": counts[2 * seen + 1]}
    )


def _compute_term_frequencies(batches: Batches, buckets: np.ndarray) -> Batches:
    """For each example, find which of `buckets` occur and their frequency as a fraction of all its n-grams."""
    bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
    bucket_mask[buckets] = True
    for batch in rebatch_by_bytes(batches, "text"):
        bags = Bags.of(batch["text"])
        text_indices, bucket_ids, counts = bags.only(bucket_mask).counts()
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(batch)))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "toxic": batch["toxic"],
                "subwords": to_lists(
                    np.searchsorted(buckets, bucket_ids).astype(np.int32), offsets
                ),
                "shares": to_lists(
                    (counts / bags.sizes()[text_indices]).astype(np.float32), offsets
                ),
            }
        )


def _fit(
    model: ToxicityModel, examples: pa.Table, learning_rates: np.ndarray, steps: int
) -> None:
    """Minimize cross-entropy, updating `model` in place.

    Each embedding has its own learning rate, so the most reliable n-grams contribute the most.
    """
    (subword_ids, offsets), (term_freqs, _) = (
        from_lists(examples[name].combine_chunks()) for name in ("subwords", "shares")
    )
    example_ids = parent_indices(offsets)
    labels = examples["toxic"].to_numpy()
    # Weight by inverse square root of class frequency to partially correct class imbalance.
    weights = np.bincount(labels)[labels.astype(int)] ** -0.5
    parameters = model.embeddings, model.output, model.bias
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        margins = np.diff(model.embeddings @ model.output)[:, 0]
        probs = _sigmoid(
            np.bincount(example_ids, term_freqs * margins[subword_ids], len(labels))
            + np.diff(model.bias)
        )
        error = (probs - labels) * weights / weights.sum()
        logit_grads = np.outer(
            np.bincount(subword_ids, term_freqs * error[example_ids], len(margins)),
            [-1, 1],
        )
        grads = (
            logit_grads @ model.output.T,
            model.embeddings.T @ logit_grads,
            error.sum() * np.array([-1, 1]),
        )
        for param, grad, m, v, lr in zip(
            parameters,
            grads,
            first_moments,
            second_moments,
            (learning_rates[:, None], 1, 0.1),
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            # Adding the layer's mean second moment damps updates to parameters that few examples affect.
            denominator = np.sqrt((v + v.mean()) / (1 - 0.99**step)) + 1e-12
            param -= lr * (1 - step / (steps + 1)) * m / (1 - 0.9**step) / denominator
