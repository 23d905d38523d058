"""Key-based deduplication for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct, to_json, xxhash64

from playlake.functions.names import column, unique_column_name
from playlake.functions.time import DEFAULT_TIME_PATTERN
from playlake.streaming.dedup import DEFAULT_LATENESS, deduplicate_stream


def content_hash(df: DataFrame) -> Column:
    """Return a deterministic hash of each row's values, supporting any column type."""
    return xxhash64(to_json(struct(*map(column, df.columns)), {"timeZone": "UTC"}))


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    by_content: bool = False,
) -> DataFrame:
    """Return the row with the greatest `order` values per key. Nulls sort lowest; null keys form one group.

    Ties are broken arbitrarily, or by content hash if `by_content` is set, so that retries are deterministic.

    Spark plans this as a top-1 both before and after the shuffle. Each map task emits one row per key, so
    skewed keys are reduced map-side instead of sending all their rows to a single task.
    """
    rank_col = unique_column_name(df, "rank")
    sort_cols = [*map(column, order), *([content_hash(df)] if by_content else [])]
    window = Window.partitionBy(*map(column, keys)).orderBy(
        *(col.desc() for col in sort_cols)
    )
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    *,
    tie_break: Sequence[str] = (),
    time_pattern: str = DEFAULT_TIME_PATTERN,
    lateness: str | None = DEFAULT_LATENESS,
    thin_repeats: bool = True,
) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, keeping one whole row per key.

    In batch mode, keep the row with the greatest `order_by`, breaking ties by `tie_break` or, if that is empty,
    by `content_hash`. Without `order_by`, keep an arbitrary row.

    A stream cannot wait for the latest row, so it keeps the first to arrive. `order_by` is then the event-time
    column that `time_pattern` and `lateness` apply to. See `deduplicate_stream` for these and `thin_repeats`.
    """
    if not keys:
        raise ValueError("at least one key column is required")
    if df.isStreaming:
        return deduplicate_stream(
            df,
            keys,
            order_by,
            time_pattern=time_pattern,
            lateness=lateness,
            thin_repeats=thin_repeats,
        )
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return keep_latest(df, keys, [order_by, *tie_break], by_content=not tie_break)
