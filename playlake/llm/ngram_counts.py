"""Compute the training-set count of every n-gram in each document, for corpora whose n-grams do not fit on one machine.

Documents are grouped into blocks of bounded size. Each block sends its distinct n-grams, as sorted 64-bit hashes
with local training counts, to the shards that own those hash ranges. Each shard sums the counts and responds to
every block with the totals, in request order. An n-gram is shuffled once per block, regardless of its frequency.

The numbers of blocks and shards both grow with the corpus, so messages would eventually shrink to single n-grams.
Above `max_fan_out` shards, blocks therefore request wider ranges. A relay merges the requests for one range from a
group of blocks, requests the subranges as if it were a block, and returns the responses. The counts are unaffected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from playlake.llm.arrays import (
    GOLDEN_GAMMA,
    deflate,
    distinct_hashes,
    inflate,
    mix64,
    lengths_to_offsets,
    parent_indices,
    to_lists,
    column_to_numpy,
)
from playlake.llm.tasks import Batches, rebatch_by_bytes, store
from playlake.llm.words import Words
from playlake.scratch import MaterializedFrame

_START, _END = mix64(np.array([1, 2], np.uint64))
_DOCUMENT_COLUMNS = ["doc_id", "trains", "tunes", "n_tokens"]
_DOCUMENTS_SCHEMA = "doc_id array<long>, trains array<boolean>, tunes array<boolean>, n_tokens array<long>"
_BLOCKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, words binary, tokens binary"
_REQUEST_SCHEMA = (
    "block int, shard int, first long, steps binary, low binary, own binary"
)
_RESPONSE_SCHEMA = "block int, shard int, totals binary, distinct long"
_COUNTS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, counts array<binary>, deleted array<binary>"


@dataclass(frozen=True)
class CorpusTotals:
    """Document, token and distinct token counts for the training set."""

    documents: int
    tokens: int
    distinct: int


def count_ngrams(
    docs: DataFrame, order: int, block_bytes: int, shard_tokens: int, max_fan_out: int
) -> tuple[MaterializedFrame, CorpusTotals]:
    """Count n-grams over (doc_id, trains, tunes, text) rows, appending one end token to each text.

    The result has one row per block, with arrays of its documents' doc_id, trains, tunes and n_tokens. For each
    order up to `order`, `counts` holds the count of the n-gram ending at each token. `deleted` holds leave-one-out
    counts for the tokens of tuning documents, which exclude the document's own contribution.
    """
    encoded_df = docs.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
    )
    blocks = store(
        encoded_df.withColumns(
            {
                "task": spark_partition_id(),
                "turn": monotonically_increasing_id() % (1 << 33),
            }
        ),
        turns=zeroifnull(F.max("turn")) + 1,
        tokens=zeroifnull(
            F.sum(aggregate("n_tokens", lit(0).cast("long"), lambda acc, x: acc + x))
        ),
    )
    blocks_df = blocks.rows.withColumn(
        "block", (col("task") * blocks.measured["turns"] + col("turn")).cast("int")
    )
    shards = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        blocks.measured["tokens"] // shard_tokens,
    )
    hops = next(hops for hops in count(1) if max_fan_out**hops >= shards)
    fan_out = min(max_fan_out, math.ceil(shards ** (1 / hops)))
    stored_responses = []
    for n in range(1, order + 1):
        requests = blocks_df.mapInArrow(
            partial(_emit_count_requests, n=n, shards=fan_out), _REQUEST_SCHEMA
        )
        responses = _exchange_requests(requests, fan_out, fan_out, hops).withColumn(
            "n", lit(n)
        )
        stored_responses.append(
            store(responses, distinct=zeroifnull(F.sum("distinct")))
        )
    training_df = blocks.rows.select(inline(arrays_zip("trains", "n_tokens"))).filter(
        "trains"
    )
    num_docs, num_tokens = training_df.agg(
        F.count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    responses = reduce(DataFrame.union, (frame.rows for frame in stored_responses))
    grouped_blocks, responses = (
        df.repartitionById(shards, "block").groupBy("block")
        for df in (blocks_df, responses)
    )
    token_counts = store(
        grouped_blocks.cogroup(responses).applyInArrow(
            _expand_token_counts, _COUNTS_SCHEMA
        )
    )
    for frame in (blocks, *stored_responses):
        frame.release()
    return token_counts, CorpusTotals(
        num_docs, num_tokens, stored_responses[0].measured["distinct"]
    )


def iter_blocks(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row] for name in batch.column_names}


def lag_within_document(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous token's value for each token, using `fill_value` at the start of each document."""
    lagged = np.roll(values, 1)
    lagged[offsets[:-1]] = fill_value
    return lagged


def _encode_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", block_bytes):
        hashes, lengths = [], []
        for words in (
            Words(chunk["text"]) for chunk in rebatch_by_bytes(iter([batch]), "text")
        ):
            hashes.append(np.insert(words.hashes(), words.offsets[1:], _END))
            lengths.append(np.diff(words.offsets) + 1)
        vocabulary, tokens = distinct_hashes(np.concatenate(hashes))
        batch = batch.append_column("n_tokens", pa.array(np.concatenate(lengths)))
        yield pa.record_batch(
            {name: to_lists(batch[name], [0, len(batch)]) for name in _DOCUMENT_COLUMNS}
            | {"words": [vocabulary.tobytes()], "tokens": [deflate(tokens)]}
        )


class _BlockTokens:
    """A block's tokens, dictionary-encoded as indices into its sorted vocabulary."""

    def __init__(self, block: dict[str, pa.Scalar]) -> None:
        self.vocabulary = np.frombuffer(block["words"].as_py(), np.uint64)
        self.places = inflate(block["tokens"].as_py())
        self.offsets = lengths_to_offsets(column_to_numpy(block["n_tokens"].values))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token.

        Each document is left-padded with start tokens.
        """
        if n == 1:
            return self.vocabulary, self.places
        hashes = word_hashes = self.vocabulary.take(self.places)
        for _ in range(1, n):
            hashes = lag_within_document(hashes, self.offsets, _START)
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes
        return distinct_hashes(hashes)


def _exchange_requests(
    requests: DataFrame, shards: int, fan_out: int, hops: int
) -> DataFrame:
    """Return a response to each request over `shards` hash ranges, subdividing the ranges at each additional hop."""
    if hops == 1:
        return requests.repartitionById(shards, "shard").mapInArrow(
            _answer_requests, _RESPONSE_SCHEMA
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(relay_requests)
        first_child = relay_requests["shard"][0].as_py() * fan_out
        child_shards = range(first_child, first_child + fan_out)
        return pa.table(
            _build_shard_requests(
                relay_requests["relay"][0],
                merged.grams,
                merged.own,
                child_shards,
                shards * fan_out,
            )
        )

    def route_responses(relay_requests: pa.Table, answers: pa.Table) -> pa.Table:
        totals = np.concatenate(
            list(map(inflate, answers.sort_by("narrower")["totals"].to_pylist()))
        )
        return _MergedRequests(relay_requests).answers(
            totals, answers["distinct"].to_numpy().sum()
        )

    relayed_df = requests.withColumn("relay", (col("block") / fan_out).cast("int"))
    relay_groups = relayed_df.repartition("relay", "shard").groupBy("relay", "shard")
    responses = _exchange_requests(
        relay_groups.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        shards * fan_out,
        fan_out,
        hops - 1,
    )
    responses = responses.withColumnsRenamed({"block": "relay", "shard": "narrower"})
    responses = responses.withColumn("shard", (col("narrower") / fan_out).cast("int"))
    return relay_groups.cogroup(responses.groupBy("relay", "shard")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


def _emit_count_requests(batches: Batches, n: int, shards: int) -> Batches:
    for block in iter_blocks(batches):
        tokens = _BlockTokens(block)
        ngrams, ngram_idx = tokens.grams(n)
        is_training_token = np.repeat(
            column_to_numpy(block["trains"].values), np.diff(tokens.offsets)
        )
        yield _build_shard_requests(
            block["block"],
            ngrams,
            np.bincount(ngram_idx[is_training_token], minlength=len(ngrams)),
            range(shards),
            shards,
        )


def _build_shard_requests(
    sender: pa.Scalar,
    ngrams: np.ndarray,
    local_counts: np.ndarray,
    shard_range: range,
    shards: int,
) -> pa.RecordBatch:
    """Build one request row for each shard in `shard_range` that owns any of the sorted `ngrams`.

    The high 32 bits of the hashes are delta-encoded to keep the values small.
    """
    high, low = ngrams >> 32, ngrams.astype("<u4")
    bounds = np.searchsorted(
        high,
        (np.arange(shard_range.start, shard_range.stop + 1, dtype=np.uint64) << 32)
        // shards,
    )
    nonempty_shards = np.flatnonzero(np.diff(bounds))
    parts = [slice(bounds[shard], bounds[shard + 1]) for shard in nonempty_shards]
    return pa.record_batch(
        {
            "block": pa.repeat(sender, len(parts)),
            "shard": (shard_range.start + nonempty_shards).astype(np.int32),
            "first": high[bounds[nonempty_shards]].view(np.int64),
            "steps": [deflate(np.diff(high[part])) for part in parts],
            "low": [low[part].tobytes() for part in parts],
            "own": [deflate(local_counts[part]) for part in parts],
        }
    )


class _MergedRequests:
    """Requests merged into sorted distinct n-grams (`grams`) and their counts summed across senders (`own`)."""

    def __init__(self, requests: pa.Table) -> None:
        self.senders = requests.select(["block", "shard"])
        ngrams = []
        local_counts = []
        for request in requests.to_pylist():
            high = request["first"] + lengths_to_offsets(inflate(request["steps"]))
            ngrams.append(high << 32 | np.frombuffer(request["low"], "<u4"))
            local_counts.append(inflate(request["own"]))
        self.offsets = lengths_to_offsets(list(map(len, ngrams)))
        self.grams, self.which = distinct_hashes(np.concatenate(ngrams).view(np.uint64))
        summed_counts = np.bincount(self.which, np.concatenate(local_counts))
        self.own = summed_counts.astype(np.min_scalar_type(int(summed_counts.max())))

    def answers(self, totals: np.ndarray, num_distinct: int) -> pa.Table:
        """Build one response per request, with `totals` in request order. Only the first reports `num_distinct`."""
        totals, distinct_counts = totals.take(self.which), np.zeros(
            len(self.senders), np.int64
        )
        distinct_counts[0] = num_distinct
        encoded_totals = [
            deflate(totals[start:end]) for start, end in pairwise(self.offsets)
        ]
        return self.senders.append_column("totals", [encoded_totals]).append_column(
            "distinct", [distinct_counts]
        )


def _answer_requests(batches: Batches) -> Batches:
    """Aggregate all requests for one shard and yield the responses."""
    if batches := list(batches):
        merged = _MergedRequests(pa.table(pa.concat_batches(batches)))
        yield from merged.answers(merged.own, np.count_nonzero(merged.own)).to_batches()


def _expand_token_counts(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Expand one block's responses, which are aligned with its sorted distinct n-grams, into per-token counts."""
    (block,) = iter_blocks(blocks.to_batches())
    tokens, totals_by_order = _BlockTokens(block), {}
    for response in answers.sort_by(
        [("n", "ascending"), ("shard", "ascending")]
    ).to_pylist():
        totals_by_order.setdefault(response["n"], []).append(
            inflate(response["totals"])
        )
    is_tuning_doc = column_to_numpy(block["tunes"].values)
    lengths = np.diff(tokens.offsets)
    is_tuning_token = np.repeat(is_tuning_doc, lengths)
    doc_idx = parent_indices(lengths_to_offsets(lengths[is_tuning_doc]))
    counts, leave_one_out_counts = [], []
    for n, totals in totals_by_order.items():
        _, ngram_idx = tokens.grams(n)
        token_counts = np.concatenate(totals).take(ngram_idx)
        _, doc_ngram_idx = distinct_hashes(
            mix64((doc_idx << 32 | ngram_idx[is_tuning_token]).view(np.uint64))
        )
        counts.append(deflate(token_counts))
        leave_one_out_counts.append(
            deflate(
                token_counts[is_tuning_token].astype(np.int64)
                - np.bincount(doc_ngram_idx)[doc_ngram_idx]
            )
        )
    return (
        blocks.select(_DOCUMENT_COLUMNS)
        .append_column("counts", [[counts]])
        .append_column("deleted", [[leave_one_out_counts]])
    )
