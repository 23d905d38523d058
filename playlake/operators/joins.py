"""Fact-to-dimension joins that tolerate skewed join keys.

These joins do not force a broadcast. Spark broadcasts a dimension when it is small enough, and otherwise
shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from playlake.operators.scd import ChangeSpec, deduplicate_changes
from playlake.operators.timeline import Timeline

_UNLIMITED_PARTITIONS = 2**31 - 1
_IS_EVENT = "_as_of_is_event"


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join `facts` to `dimension` with a plan that is eligible for AQE skew join optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle. A dimension that was just
    reduced to one row per key would skip its shuffle, sending all facts for a hot key to a single task.
    A no-op coalesce makes the planner discard that partitioning.
    """
    return facts.join(dimension.coalesce(_UNLIMITED_PARTITIONS), on, how)


def as_of_join(
    events: DataFrame,
    order_cols: Sequence[str],
    changes: DataFrame,
    spec: ChangeSpec,
    output_col: str,
    sampling_df: DataFrame | None = None,
) -> DataFrame:
    """Join each event to its key's latest change at or before the event time, as the struct `output_col`.

    `order_cols` lists the event time column, followed by non-null tie-breakers for simultaneous events.
    Events and changes are sorted into one timeline, so cost scales with the sum of their sizes, not the product.
    `sampling_df` is a cheaper DataFrame for detecting hot keys, such as the events before deduplication.
    """
    return as_of_joins(events, order_cols, {output_col: (changes, spec)}, sampling_df)


def as_of_joins(
    events: DataFrame,
    order_cols: Sequence[str],
    histories: Mapping[str, tuple[DataFrame, ChangeSpec]],
    sampling_df: DataFrame | None = None,
) -> DataFrame:
    """Apply an `as_of_join` for each output column in `histories`, detecting all hot keys from one sample."""

    def align_to_events(df: DataFrame, spec: ChangeSpec, output_col: str) -> DataFrame:
        # Null tie-breakers make a change sort before events with the same timestamp.
        null_tie_breakers = (
            lit(None).cast(events.schema[name].dataType).alias(name)
            for name in order_cols[1:]
        )
        state = struct(*(name for name in df.columns if name not in spec.keys))
        return df.select(
            *spec.keys,
            col(spec.sequence).alias(order_cols[0]),
            *null_tie_breakers,
            state.alias(output_col)
        )

    key_lists = [list(spec.keys) for _, spec in histories.values()]
    positions = (events if sampling_df is None else sampling_df).select(
        *dict.fromkeys(sum(key_lists, [])), *order_cols
    )
    for output_col, (changes, spec) in histories.items():
        positions = positions.unionByName(
            align_to_events(changes, spec, output_col).drop(output_col),
            allowMissingColumns=True,
        )
    timelines = Timeline.fit_each(positions, key_lists, order_cols)
    for timeline, (output_col, (changes, spec)) in zip(timelines, histories.items()):
        states = timeline.prepare(
            align_to_events(deduplicate_changes(changes, spec), spec, output_col)
        )
        combined = timeline.place(events.withColumn(_IS_EVENT, lit(True))).unionByName(
            states, True
        )
        events = (
            timeline.fill_forward(combined, output_col, known=states)
            .filter(_IS_EVENT)
            .select(*events.columns, output_col)
        )
    return events
