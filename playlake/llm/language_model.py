"""Score texts with an n-gram language model using Jelinek-Mercer smoothing (deleted interpolation)."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from playlake.llm.arrays import (
    inflate,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
    column_to_numpy,
)
from playlake.llm.ngram_counts import (
    CorpusTotals,
    count_ngrams,
    iter_blocks,
    lag_within_document,
)
from playlake.llm.tasks import Batches, limit_arrow_batches

MAX_ORDER = 5
# A context's frequency class is the number of these thresholds its count reaches. Class 0 is an unseen context.
CONTEXT_COUNT_BOUNDS = (1, 2, 4, 16, 64, 256, 1_024, 8_192, 65_536, 1_048_576)

_NUM_CONTEXT_CLASSES = len(CONTEXT_COUNT_BOUNDS) + 1
_WARM_UP_STEPS = 12
_TOKENS_PER_CHUNK = 1 << 15
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class ScoringResult:
    """Document scores, interpolation weights by order (from 0) and bucket, and the log likelihood before each EM pass."""

    documents: DataFrame
    weights: np.ndarray
    log_likelihoods: list[float]


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    *,
    tuning_folds: int = 8,
    max_passes: int = 20,
    tolerance: float = 1e-3,
    block_bytes: int = 8 << 20,
    shard_tokens: int = 2_000_000,
    max_fan_out: int = 4_096,
) -> ScoringResult:
    """Train on the documents that are not `held_out`, then score every document.

    Tokens are the `Words` of a text plus one end token. A token's probability is a mixture of the uniform
    distribution and the maximum-likelihood estimates of every order. The weights depend on a bucket, defined by the
    frequency classes of the token's contexts. They are fitted by expectation-maximisation (EM) on one in
    `tuning_folds` training documents, using leave-one-document-out counts, until a pass improves the log likelihood
    by less than `tolerance` nats per token.

    The columns are doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under an add-one unigram model), score (log10 probability under this model) and perplexity.

    `block_bytes` and `shard_tokens` (see `ngram_counts`) bound task memory, at roughly 50 bytes per token.
    `max_fan_out` limits the number of messages a block is split into. None of the three affects the counts.

    A null or empty text has only the end token, and rows with a null `held_out` are used for training. Duplicate rows
    are each counted and scored. Without training text every score is 0. Empty input produces empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    if max_fan_out < 2:
        raise ValueError("max_fan_out must be at least 2")
    limit_arrow_batches(docs.sparkSession)
    is_training = ~held_out.eqNullSafe(True)
    is_tuning = is_training & (pmod(xxhash64("doc_id"), lit(tuning_folds)) == 0)
    flagged_docs = docs.select(
        col("doc_id").cast("long"),
        is_training.alias("trains"),
        is_tuning.alias("tunes"),
        "text",
    )
    count_blocks, totals = count_ngrams(
        flagged_docs, order, block_bytes, shard_tokens, max_fan_out
    )
    weights, log_likelihoods = _fit_interpolation_weights(
        count_blocks.rows, totals, order, max_passes, tolerance
    )
    scores = count_blocks.rows.drop("deleted").mapInArrow(
        partial(_score_blocks, totals=totals, weights=weights), _SCORES_SCHEMA
    )
    return ScoringResult(
        scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens"))),
        weights,
        log_likelihoods,
    )


def _compute_ngram_estimates(
    counts: list[np.ndarray],
    offsets: np.ndarray,
    num_documents: int,
    num_tokens: np.ndarray | int,
    vocab_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's probability estimates for orders 0 and up, and its bucket.

    Every n-gram except a document's last is followed by a token. A context's count therefore equals that of the
    shorter n-gram ending one token earlier, and the start-of-document context occurs once per document.
    """
    estimates = np.empty((len(counts) + 1, offsets[-1]))
    estimates[0], estimates[1] = 1 / (vocab_size + 1), counts[0] / np.maximum(
        num_tokens, 1
    )
    bucket = np.zeros(offsets[-1], np.int64)
    class_by_exponent = np.searchsorted(
        CONTEXT_COUNT_BOUNDS, 1 << np.arange(63) >> 1, side="right"
    )
    for n in range(2, len(counts) + 1):
        context_counts = lag_within_document(
            counts[n - 2].astype(float), offsets, num_documents
        )
        estimates[n] = counts[n - 1] / np.maximum(context_counts, 1)
        bucket = (
            bucket * _NUM_CONTEXT_CLASSES
            + class_by_exponent[np.frexp(context_counts)[1]]
        )
    return estimates, bucket


def _fit_interpolation_weights(
    blocks: DataFrame,
    totals: CorpusTotals,
    order: int,
    max_passes: int,
    tolerance: float,
) -> tuple[np.ndarray, list[float]]:
    # A pseudocount of one per usable estimate regularises sparse buckets. An unseen context has no estimate.
    classes = np.indices([_NUM_CONTEXT_CLASSES] * (order - 1)).reshape(
        order - 1, _NUM_CONTEXT_CLASSES ** (order - 1)
    )
    prior = np.vstack(
        [
            np.ones(classes.shape[1]),
            np.full(classes.shape[1], totals.tokens > 0),
            classes > 0,
        ]
    )
    weights = prior / prior.sum(axis=0)
    log_likelihoods = []
    while len(log_likelihoods) < max_passes and (
        len(log_likelihoods) < 3
        or log_likelihoods[-1] - log_likelihoods[-2] >= tolerance
    ):
        # The first pass runs several local EM steps per block, which avoids most full passes over the data.
        e_step = partial(
            _run_expectation_step,
            totals=totals,
            weights=weights,
            prior=prior,
            steps=1 if log_likelihoods else _WARM_UP_STEPS,
        )
        partial_stats = blocks.select("tunes", "n_tokens", "deleted").mapInArrow(
            e_step, "cell long, tokens double, fit double"
        )
        total_stats = (
            partial_stats.groupBy("cell").agg(F.sum("tokens"), F.sum("fit")).toArrow()
        )
        cells, token_counts, log_likelihood = (
            column.to_numpy() for column in total_stats.columns
        )
        if not len(cells):
            break
        expected_counts = prior + np.bincount(cells, token_counts, prior.size).reshape(
            prior.shape
        )
        weights = expected_counts / expected_counts.sum(axis=0)
        log_likelihoods.append(float(log_likelihood.sum() / token_counts.sum()))
    return weights, log_likelihoods


def _run_expectation_step(
    batches: Batches,
    totals: CorpusTotals,
    weights: np.ndarray,
    prior: np.ndarray,
    steps: int,
) -> Batches:
    """Yield the tuning tokens' expected counts per order and bucket, and their log likelihood under `weights`."""
    total_expected_counts = np.zeros(weights.shape)
    log_likelihood = np.zeros(weights.shape)
    for block in iter_blocks(batches):
        lengths = column_to_numpy(block["n_tokens"].values)[
            column_to_numpy(block["tunes"].values)
        ]
        counts = list(map(inflate, block["deleted"].as_py()))
        num_other_tokens = totals.tokens - np.repeat(lengths, lengths)
        num_other_docs = max(totals.documents - 1, 0)
        estimates, bucket = _compute_ngram_estimates(
            counts,
            lengths_to_offsets(lengths),
            num_other_docs,
            num_other_tokens,
            totals.distinct,
        )
        local_weights = weights
        for step in range(steps):
            weighted_estimates = estimates * local_weights.take(bucket, axis=1)
            probability = weighted_estimates.sum(axis=0)
            if not step:
                log_likelihood[0] += np.bincount(
                    bucket, np.log(probability), weights.shape[1]
                )
            expected_counts = np.array(
                [
                    np.bincount(bucket, term / probability, weights.shape[1])
                    for term in weighted_estimates
                ]
            )
            local_weights = (expected_counts + prior) / (expected_counts + prior).sum(
                axis=0
            )
        total_expected_counts += expected_counts
    cells = np.flatnonzero(total_expected_counts)
    yield pa.record_batch(
        {
            "cell": cells,
            "tokens": total_expected_counts.flat[cells],
            "fit": log_likelihood.flat[cells],
        }
    )


def _score_blocks(
    batches: Batches, totals: CorpusTotals, weights: np.ndarray
) -> Batches:
    for block in iter_blocks(batches):
        lengths, all_counts = column_to_numpy(block["n_tokens"].values), list(
            map(inflate, block["counts"].as_py())
        )
        doc_offsets, held_out = lengths_to_offsets(lengths), ~column_to_numpy(
            block["trains"].values
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(doc_offsets[:-1] // _TOKENS_PER_CHUNK)),
                len(lengths),
            ]
        ):
            counts = [c[doc_offsets[start] : doc_offsets[end]] for c in all_counts]
            offsets = lengths_to_offsets(lengths[start:end])
            estimates, bucket = _compute_ngram_estimates(
                counts, offsets, totals.documents, totals.tokens, totals.distinct
            )
            probability = sum(
                estimate * weight[bucket]
                for estimate, weight in zip(estimates, weights)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].values[start:end],
                    "held_out": held_out[start:end],
                    "n_tokens": lengths[start:end],
                    "n_known": segment_sums(counts[0] > 0, offsets, np.int64),
                    "train_tokens": np.full(end - start, totals.tokens),
                    "base_score": segment_sums(
                        np.log10(
                            (counts[0] + 1.0) / (totals.tokens + totals.distinct + 1)
                        ),
                        offsets,
                    ),
                    "score": segment_sums(np.log10(probability), offsets),
                }
            )
