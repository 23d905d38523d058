"""Join selection results computed on narrow rows back to the documents, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    xxhash64,
)

from playlake.functions.names import column, unique_column_name
from playlake.llm.tasks import broadcast_if_small, store
from playlake.operators.dedup import keep_latest


def text_digest() -> Column:
    """Return a text hash that, together with `doc_id`, identifies documents even when ids are null or duplicated."""
    return xxhash64("text").alias("digest")


def repeat_documents(docs: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Repeat or drop each document in `docs` according to its `copies` value in `counts_df`.

    `counts_df` has one (doc_id, digest, rows, copies) row per document, where `rows` is its number of occurrences
    in `docs`. Only entries where `rows` or `copies` differs from 1 are joined; other documents pass through unchanged.
    """
    change_col, digest_col, copy_col = (
        unique_column_name(docs, base_name)
        for base_name in ("decision", "digest", "copy")
    )
    changed_df = counts_df.filter((col("rows") != 1) | (col("copies") != 1))
    stored_changes = store(
        changed_df.select(
            struct("doc_id", "digest", "rows", "copies").alias(change_col)
        ),
        repeated=count_if(col(change_col)["rows"] > 1),
    )
    change = col(change_col)
    join_condition = col("doc_id").cast("long").eqNullSafe(change["doc_id"]) & (
        col(digest_col) == change["digest"]
    )
    joined_df = docs.withColumn(digest_col, text_digest()).join(
        broadcast_if_small(stored_changes), join_condition, "left"
    )
    if stored_changes.measured["repeated"]:
        is_duplicate = coalesce(change["rows"] > 1, lit(False))
        deduplicated_df = keep_latest(
            joined_df.filter(is_duplicate), ["doc_id", digest_col], [digest_col]
        )
        joined_df = joined_df.filter(~is_duplicate).unionByName(deduplicated_df)
    copies = array_repeat(lit(True), coalesce(change["copies"], lit(1)).cast("int"))
    return joined_df.withColumn(copy_col, explode(copies)).select(
        *map(column, docs.columns)
    )
