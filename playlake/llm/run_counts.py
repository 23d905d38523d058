"""Aggregate counts of hashed runs across a host's partitions without loading all runs of a large host into one task.

Each partition (`part`) distributes its counts to the host's shards by hash range. Each shard sums them and responds
to every partition with the totals for the runs it reported. Responses identify a run by its index within the
partition, which is much more compact than its hash.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from playlake.llm.arrays import deflate, inflate, column_to_numpy, with_columns
from playlake.llm.tasks import Batches, map_groups

_RESPONSE_SCHEMA = "host long, part long, runs binary, counts binary, total long"
REPORT_SCHEMA = f"{_RESPONSE_SCHEMA}, shard long, hashes binary"

# Each shard holds roughly this many partitions' worth of runs.
_PARTS_PER_SHARD = 8


class RunCounts(NamedTuple):
    """Run indices into a partition's sorted hashes, a count per run, and the total used as their denominator."""

    runs: np.ndarray
    counts: np.ndarray
    total: int


def presence_counts(runs: np.ndarray) -> RunCounts:
    """Return a count of 1 per run, so that aggregation gives the number of partitions containing each run."""
    return RunCounts(runs, np.ones_like(runs), 1)


def build_count_report(
    pages: pa.Table,
    local_counts: RunCounts,
    hashes: np.ndarray,
    hash_limit: int = 1 << 64,
) -> pa.Table:
    """Build the count report for the partition containing `pages`.

    Run indices and `hashes` must be sorted ascending, and all hashes must be below `hash_limit`. Every shard gets
    a row, even if it has no runs, because it needs the total.
    """
    num_shards = -(-pages["parts"][0].as_py() // _PARTS_PER_SHARD)
    run_hashes = hashes[local_counts.runs]
    split_points = np.searchsorted(
        run_hashes,
        np.array(
            [hash_limit * shard // num_shards for shard in range(1, num_shards)],
            np.uint64,
        ),
    )
    key_columns = {
        name: pa.repeat(pages[name][0], num_shards) for name in ("host", "part")
    }
    return pa.table(
        {
            **key_columns,
            **_encode_counts(local_counts, split_points),
            "shard": np.arange(num_shards),
            "hashes": _delta_encode(run_hashes, split_points),
        }
    )


def aggregate_reports(reports: DataFrame, at_least: int = 0) -> GroupedData:
    """Return host-wide counts of the reported runs, grouped by (host, part), omitting counts below `at_least`."""
    responses = map_groups(
        reports,
        ["host", "shard"],
        partial(_aggregate_shard, at_least=at_least),
        _RESPONSE_SCHEMA,
    )
    return responses.groupBy("host", "part")


def received(responses: pa.Table) -> RunCounts:
    """Decode and combine the shard responses for one partition."""
    runs = np.concatenate(_delta_decode(responses["runs"])).astype(np.int64)
    return RunCounts(runs, _decode_counts(responses), responses["total"][0].as_py())


def _aggregate_shard(reports: pa.RecordBatch, at_least: int) -> Batches:
    hash_idx = np.unique(
        np.concatenate(_delta_decode(reports["hashes"])), return_inverse=True
    )[1]
    counts = np.bincount(hash_idx, _decode_counts(reports)).astype(np.int64)[hash_idx]
    runs = _delta_decode(reports["runs"])
    frequent_idx = np.flatnonzero(counts >= at_least)
    split_points = np.searchsorted(
        frequent_idx, np.cumsum([len(part_runs) for part_runs in runs])[:-1]
    )
    host_counts = RunCounts(
        np.concatenate(runs)[frequent_idx],
        counts[frequent_idx],
        column_to_numpy(reports["total"]).sum(),
    )
    yield with_columns(
        reports.select(["host", "part"]), **_encode_counts(host_counts, split_points)
    )


def _encode_counts(
    run_counts: RunCounts, split_points: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "runs": _delta_encode(run_counts.runs, split_points),
        "counts": pa.array(
            [deflate(chunk) for chunk in np.split(run_counts.counts, split_points)]
        ),
        "total": pa.array([run_counts.total] * (len(split_points) + 1), pa.int64()),
    }


def _decode_counts(messages: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.concatenate(
        [inflate(encoded) for encoded in messages["counts"].to_pylist()]
    )


def _delta_encode(sorted_values: np.ndarray, split_points: np.ndarray) -> pa.Array:
    """Split ascending values at `split_points` and delta-encode each chunk, since deltas need fewer bits."""
    chunks = np.split(sorted_values.astype(np.uint64), split_points)
    return pa.array([deflate(np.diff(chunk, prepend=np.uint64(0))) for chunk in chunks])


def _delta_decode(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.cumsum(inflate(deltas), dtype=np.uint64) for deltas in column.to_pylist()
    ]
