"""Mix sources according to target weights, where a document may belong to multiple sources."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from playlake.llm.arrays import column_to_numpy, with_columns
from playlake.llm.flow import solve_min_cost_flow
from playlake.llm.selection import repeat_documents, text_digest
from playlake.llm.tasks import Batches, map_groups, store
from playlake.llm.words import word_count

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# Each membership pattern's documents are split into random slices, and each slice fills its share of the quotas.
# The document count per slice is chosen within this range so that even the largest document is a small fraction of it.
DOCUMENTS_PER_SLICE = 2_000, 500_000
MAX_SLICE_FRACTION = 0.05

_QUOTA_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "epochs": pa.float64(),
    }
)
_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.list_(pa.string()),
        "slices": pa.int64(),
        "quotas": pa.list_(_QUOTA_TYPE),
    }
)
_MIX_SCHEMA = (
    "doc_id long, digest long, size long, source string, source_size long, target double, "
    "copies long, taken long, is_first boolean"
)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    sources: str = "source",
    *,
    size: Column | None = None,
    total: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> DataFrame:
    """Compute how many times to sample each document, returning one row per (document, source) membership.

    The output columns are doc_id, digest, size, source, source_size, target, copies, taken (`copies` times `size`)
    and is_first (true for exactly one source per input row).

    `sources` names a string or array column. `weights` is either a mapping from source to weight (missing sources
    get zero) or a function from the list of sources, sorted by code point with null last, to their weights.
    `total` defaults to the corpus size and is split by `allocate_capped_targets`. `size` defaults to the word count.

    Documents are aggregated by membership pattern (their set of sources), and only these aggregates are collected
    to the driver. A minimum-cost flow over them assigns patterns to quotas; more than `max_patterns` patterns raise
    a ValueError. Whole documents are then sampled in a deterministic, seeded order, each at most `max_epochs` times
    overall. If overlap between sources makes the targets infeasible, they are filled as far as possible.

    Null is treated as a separate source, and null or empty arrays map to it. Null or empty text has size 0 and is
    never sampled. Duplicate rows are sampled separately, a null `doc_id` is preserved, and empty input returns
    no rows.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    sizes_df = docs.select(
        col("doc_id").cast("long"),
        text_digest(),
        size.alias("size"),
        _membership_pattern(docs, sources),
    )
    sizes_df = store(sizes_df).rows
    pattern_stats = (
        sizes_df.groupBy("pattern")
        .agg(F.sum("size"), count("*"), F.max("size"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(pattern_stats) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} different sets of sources"
        )
    plan_df = docs.sparkSession.createDataFrame(
        _plan_quotas(pattern_stats, weights, total, max_epochs)
    )
    sample_key = xxhash64(lit(seed), "doc_id", "digest")
    sliced_df = sizes_df.join(broadcast(plan_df), "pattern").withColumns(
        {
            "draw": sample_key,
            "slice": pmod(sample_key, "slices"),
            "pattern": xxhash64(to_json("pattern")),
        }
    )
    return map_groups(
        sliced_df,
        ["pattern", "slice"],
        partial(_sample_slice, max_epochs=max_epochs),
        _MIX_SCHEMA,
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat or drop rows of `docs` according to a `mix_sources` result, summing counts for rows with equal id and text."""
    counts_df = mix.groupBy("doc_id", "digest").agg(
        count_if("is_first").alias("rows"), F.sum("copies").alias("copies")
    )
    return repeat_documents(docs, counts_df)


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: int
) -> list[float]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a source's cap to the others."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [0.0] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        target = min(caps[source], remaining * shares[source] / remaining_weight)
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - shares[source],
        )
    return targets


def _membership_pattern(docs: DataFrame, sources: str) -> Column:
    source_array = (
        col(sources)
        if isinstance(docs.schema[sources].dataType, ArrayType)
        else array(sources)
    )
    source_array = array_sort(array_distinct(source_array.cast("array<string>")))
    return (
        when(F.size(source_array) > 0, source_array)
        .otherwise(array(lit(None)))
        .alias("pattern")
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _plan_quotas(
    pattern_stats: list[tuple], weights: Weights, total: int | None, max_epochs: int
) -> pa.Table:
    """Compute the epochs each pattern contributes to each source from (pattern, size, num_docs, max_doc_size) rows."""
    pattern_stats = sorted(
        pattern_stats, key=lambda entry: list(map(_source_sort_key, entry[0]))
    )
    source_sizes: Counter[Source] = Counter()
    for pattern, size, *_ in pattern_stats:
        source_sizes.update(dict.fromkeys(pattern, size))
    names = sorted(source_sizes, key=_source_sort_key)
    source_index = {name: i for i, name in enumerate(names)}
    sizes = [size for _, size, *_ in pattern_stats]
    targets = allocate_capped_targets(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        [max_epochs * source_sizes[name] for name in names],
        sum(sizes) if total is None else total,
    )
    patterns = [
        [source_index[name] for name in pattern] for pattern, *_ in pattern_stats
    ]
    rows = []
    flows = solve_min_cost_flow(patterns, sizes, list(map(round, targets)), max_epochs)
    for (pattern, size, num_docs, max_doc_size), flow in zip(pattern_stats, flows):
        max_slices, min_slices = (
            -(-num_docs // per_slice) for per_slice in DOCUMENTS_PER_SLICE
        )
        num_slices = max(
            min_slices,
            min(max_slices, int(MAX_SLICE_FRACTION * size / max(max_doc_size, 1))),
        )
        quotas = [
            (names[s], source_sizes[names[s]], targets[s], tokens / max(size, 1))
            for s, tokens in flow.items()
        ]
        rows.append({"pattern": pattern, "slices": num_slices, "quotas": quotas})
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def _sample_slice(rows: pa.RecordBatch, max_epochs: int) -> Batches:
    """Fill the slice's share of each quota, always selecting the least-sampled documents first."""
    quotas = rows["quotas"][0].as_py()
    rows = rows.sort_by([("draw", "ascending"), ("size", "ascending")]).select(
        ["doc_id", "digest", "size"]
    )
    sizes = column_to_numpy(rows["size"])
    epochs_used = np.where(sizes > 0, 0, max_epochs)
    for quota in quotas:
        epochs_before = epochs_used.copy()
        remaining = round(quota["epochs"] * sizes.sum())
        for epoch in range(epochs_used.min(), max_epochs):
            candidates = np.flatnonzero(epochs_used == epoch)
            selected = candidates[_fill_quota(sizes[candidates], remaining)]
            epochs_used[selected] += 1
            remaining -= sizes[selected].sum()
            if len(selected) < len(candidates):
                break
        quota_columns = {
            name: pa.repeat(pa.scalar(quota[name], _QUOTA_TYPE[name].type), len(rows))
            for name in _QUOTA_TYPE.names[:3]
        }
        copies = epochs_used - epochs_before
        is_first = np.full(len(rows), quota is quotas[0])
        yield with_columns(
            rows,
            **quota_columns,
            copies=copies,
            taken=copies * sizes,
            is_first=is_first,
        )


def _fill_quota(sizes: np.ndarray, remaining: int) -> np.ndarray:
    """Return a mask of sizes that sum to approximately `remaining`, preferring earlier entries.

    An entry is selected if it fits, or if its overshoot is less than the shortfall from selecting all later entries
    instead. Smaller entries are then deselected to reduce the overshoot.
    """
    selected = np.zeros(len(sizes), bool)
    suffix_sum = int(sizes.sum())
    remaining = int(remaining)
    for i, size in enumerate(sizes.tolist()):
        suffix_sum -= size
        if size <= remaining or size - remaining < remaining - suffix_sum:
            selected[i], remaining = True, remaining - size
    for i in np.flatnonzero(selected & (sizes <= -remaining))[::-1]:
        if sizes[i] <= -remaining:
            selected[i], remaining = False, remaining + sizes[i]
    return selected
