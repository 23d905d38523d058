"""Near-duplicate detection using a Jaccard similarity self-join on word shingle sets."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from playlake.llm.arrays import from_bytes, matrix_to_lists, to_bytes, column_to_numpy
from playlake.llm.chosen_path import Search, find_candidate_groups
from playlake.llm.classes import (
    LINKS_SCHEMA,
    LinkAccumulator,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
)
from playlake.llm.selection import repeat_documents, text_digest
from playlake.llm.shingles import (
    compute_fingerprints,
    compute_minhashes,
    compute_intersection_sizes,
    compute_shingle_sets,
    sketch,
)
from playlake.llm.tasks import (
    Batches,
    broadcast_if_small,
    limit_arrow_batches,
    map_groups,
    rebatch_by_bytes,
    store,
)
from playlake.operators.joins import lookup_join
from playlake.scratch import MaterializedFrame

_SIGNATURE_SCHEMA = "id long, digest long, fingerprint binary, size long, tokens array<int>, sketch binary"
_CONTENTS_SCHEMA = "node long, copies long, tile long, set binary"
# Each set counts as at least this many shingles, which bounds the sets per tile and so the intersection matrix size.
_MIN_SET_WEIGHT = 512


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    recall: float = 0.999,
    seed: int = 0,
    small_bucket: int = 500,
    sets_per_task: int = 16_000,
    shingles_per_tile: int = 750_000,
) -> DataFrame:
    """Group documents into near-duplicate classes, returning one row per document.

    The columns are doc_id, class_id (the smallest id in the connected component), n_links, kept (whether doc_id
    equals class_id) and digest.

    Two documents are linked if their shingle sets (`shingle_words` consecutive `Words` per shingle) have a Jaccard
    similarity of at least `threshold`. `chosen_path` generates candidates, with enough repetitions to find a pair
    at the threshold with probability `recall`; recall is higher for more similar pairs. Candidates are verified on
    their full sets, so there are no false positives. Identical sets are deduplicated before the search, and only
    candidate texts are shuffled.

    A text shorter than one shingle is linked only to texts with the same words, so null, empty and blank texts
    form one class. Duplicate rows are linked like any other copies, and each gets an output row. A row with a null
    `doc_id` is kept only if its class has no other id. Empty input produces empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long").alias("id"), text_digest(), "text")
    signatures = store(
        texts.mapInArrow(
            partial(_compute_signatures, width=shingle_words), _SIGNATURE_SCHEMA
        )
    )
    distinct_sets = deduplicate_by_fingerprint(
        signatures.rows.withColumn("example", struct("id", "digest")).drop("digest")
    )
    search = Search.for_recall(
        recall, threshold, distinct_sets.measured["rows"], small_bucket
    )
    candidate_groups = find_candidate_groups(
        distinct_sets.rows, search, seed, sets_per_task
    )
    tiles = _assign_tiles(candidate_groups.rows, distinct_sets, shingles_per_tile)
    tile_pairs = store(
        _find_tile_pairs(candidate_groups.rows, tiles.rows), tiles.measured["rows"]
    )

    is_representative = col("id").eqNullSafe(col("example.id")) & (
        col("digest") == col("example.digest")
    )
    candidate_texts = texts.join(broadcast_if_small(tiles), is_representative).select(
        "node", "copies", "tile", "text"
    )
    shingle_sets = candidate_texts.mapInArrow(
        partial(_compute_shingles, width=shingle_words), _CONTENTS_SCHEMA
    )
    paired = (
        shingle_sets.join(broadcast_if_small(tile_pairs), "tile")
        .withColumn("other", explode("others"))
        .drop("others")
    )
    paired = paired.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    links = map_groups(
        paired,
        ["low", "high"],
        partial(_verify_candidates, threshold=threshold),
        LINKS_SCHEMA,
    )
    classes = assign_duplicate_classes(
        signatures.rows.select("id", "digest", "fingerprint"), distinct_sets, links
    )
    is_canonical = col("id").eqNullSafe(col("class_id"))
    return classes.select(
        col("id").alias("doc_id"),
        "class_id",
        "n_links",
        is_canonical.alias("kept"),
        "digest",
    )


def drop_near_duplicates(docs: DataFrame, **join_options: float) -> DataFrame:
    """Keep exactly one row per `jaccard_join` class: the one with the smallest `doc_id`, even if it is duplicated."""
    grouped_docs = jaccard_join(docs, **join_options).groupBy("doc_id", "digest")
    return repeat_documents(
        docs,
        grouped_docs.agg(
            count("*").alias("rows"), F.max("kept").cast("int").alias("copies")
        ),
    )


def _compute_signatures(batches: Batches, width: int) -> Batches:
    for rows in rebatch_by_bytes(batches, "text"):
        hashes, offsets = compute_shingle_sets(rows["text"], width)
        minhashes = compute_minhashes(hashes, offsets)
        yield pa.record_batch(
            {
                "id": rows["id"],
                "digest": rows["digest"],
                "fingerprint": to_bytes(compute_fingerprints(hashes, offsets)),
                "size": np.diff(offsets),
                "tokens": matrix_to_lists(minhashes.view(np.int32)),
                "sketch": to_bytes(sketch(minhashes)),
            }
        )


def _assign_tiles(
    candidate_groups: DataFrame,
    distinct_sets: MaterializedFrame,
    shingles_per_tile: int,
) -> MaterializedFrame:
    """Assign each candidate set to one size-bounded tile, co-locating sets from the same candidate group."""
    leaders = candidate_groups.select(
        explode("members").alias("node"), col("members")[0].alias("leader")
    )
    leader_by_node = leaders.groupBy("node").agg(F.min("leader").alias("leader"))
    sets_with_leader = distinct_sets.rows.select(
        "node", "copies", "example", "size"
    ).join(leader_by_node, "node")
    candidates = store(sets_with_leader, distinct_sets.measured["rows"]).rows
    num_tiles = ceil(F.sum(greatest("size", lit(_MIN_SET_WEIGHT))) / shingles_per_tile)
    tile_id = xxhash64("leader", pmod(xxhash64("node"), "parts"))
    with_tile_counts = lookup_join(
        candidates,
        candidates.groupBy("leader").agg(num_tiles.alias("parts")),
        "leader",
        "inner",
    )
    return store(
        with_tile_counts.select("node", "copies", "example", tile_id.alias("tile")),
        distinct_sets.measured["rows"],
    )


def _find_tile_pairs(candidate_groups: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return each tile with the tiles (`others`) that share a candidate group with it.

    Each pair of sets belongs to exactly one tile pair, so it is counted only once.
    """
    members = candidate_groups.select(
        xxhash64("members").alias("group"), "members"
    ).withColumn("node", explode("members"))
    member_tiles = lookup_join(
        members.drop("members"), tiles.select("node", "tile"), "node", "inner"
    )
    tiles_by_group = member_tiles.groupBy("group").agg(
        collect_set("tile").alias("tiles")
    )
    pairs = tiles_by_group.withColumn("tile", explode("tiles")).select(
        "tile", explode("tiles").alias("other")
    )
    return pairs.groupBy("tile").agg(collect_set("other").alias("others"))


def _compute_shingles(batches: Batches, width: int) -> Batches:
    for rows in rebatch_by_bytes(batches, "text"):
        rows = _deduplicate_sets(rows)
        yield rows.drop_columns("text").append_column(
            "set", to_bytes(*compute_shingle_sets(rows["text"], width))
        )


def _deduplicate_sets(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per `node`, since duplicate input rows produce the same set more than once."""
    first_indices = np.unique(column_to_numpy(rows["node"]), return_index=True)[1]
    return rows if len(first_indices) == len(rows) else rows.take(first_indices)


def _verify_candidates(rows: pa.RecordBatch, threshold: float) -> Batches:
    rows = _deduplicate_sets(rows)
    left, right = (
        np.flatnonzero(column_to_numpy(rows["tile"]) == rows[side][0].as_py())
        for side in ("low", "high")
    )
    hashes, offsets = from_bytes(rows["set"], np.uint64)
    intersection_sizes = compute_intersection_sizes(hashes, offsets, left, right)
    set_sizes = np.diff(offsets)
    is_similar = (
        intersection_sizes
        / (set_sizes[left, None] + set_sizes[right] - intersection_sizes)
        >= threshold
    )
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if rows["low"][0] == rows["high"][0] else is_similar
    )
    links = LinkAccumulator(rows)
    links.add(left[left_idx], right[right_idx])
    yield links.found()
