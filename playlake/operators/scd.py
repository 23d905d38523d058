"""Slowly changing dimensions (SCD) computed from the full change log.

Results depend only on the sequence values, not on arrival order or duplicate deliveries. This lets the stored
tables handle late-arriving and replayed data.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from playlake.functions.names import column
from playlake.operators.dedup import keep_latest
from playlake.operators.timeline import Timeline

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
_TRACKED = "_scd_tracked"
_PREVIOUS = "_scd_previous"
_NEXT = "_scd_next"


@dataclass(frozen=True)
class ChangeSpec:
    """Defines how changes are grouped (`keys`) and ordered (`sequence`). The highest `tie_break` wins a tie.

    Without a `tie_break`, ties are broken by content hash so that retries are deterministic.
    """

    keys: Sequence[str]
    sequence: str
    tie_break: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("keys must be a non-empty list of column names")

    @property
    def order(self) -> list[str]:
        return [self.sequence, *self.tie_break]


def get_latest_records(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest change for each key (SCD Type 1)."""
    return keep_latest(changes, spec.keys, spec.order, by_content=not spec.tie_break)


def deduplicate_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keep one change per key and sequence value, dropping changes where either is null."""
    dedup_keys = [*spec.keys, spec.sequence]
    return keep_latest(
        _drop_null_key_or_sequence(changes, spec),
        dedup_keys,
        spec.order,
        by_content=not spec.tie_break,
    )


def build_version_timeline(
    changes: DataFrame, spec: ChangeSpec
) -> tuple[Timeline, DataFrame]:
    """Return a fitted timeline and the deduplicated changes, prepared for its window methods."""
    timeline, versions = _fit_version_timeline(changes, spec)
    return timeline, timeline.prepare(versions)


def history(
    changes: DataFrame, spec: ChangeSpec, untracked: Collection[str] | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with half-open intervals; `valid_to` is null for a key's current version.

    By default, every sequence value starts a new version. If `untracked` is given, a change that affects only
    those columns and the ordering columns updates the version in place, keeping its `valid_from`.
    """
    versions = with_validity_intervals(changes, spec, untracked)
    return versions if untracked is None else versions.filter(isnotnull(VALID_FROM))


def with_validity_intervals(
    changes: DataFrame, spec: ChangeSpec, untracked: Collection[str] | None = None
) -> DataFrame:
    """Return the `history` rows plus the changes superseded by in-place updates, which have a null `valid_from`.

    A stored history must retain superseded changes, because a late change can split a version and restore them.
    """
    if unknown_cols := set(untracked or ()) - set(changes.columns):
        raise ValueError(
            f"untracked columns {sorted(unknown_cols)} are not among {changes.columns}"
        )
    if conflicting_cols := {VALID_FROM, VALID_TO} & set(changes.columns):
        raise ValueError(
            f"a history adds the columns {sorted(conflicting_cols)}; rename those of the changes"
        )
    sequence_col = spec.sequence
    if untracked is None:
        timeline, versions = _fit_version_timeline(changes, spec)
        # Only sequence values carry over between slices, and those are the same before and after deduplication.
        sliced_changes = timeline.place(_drop_null_key_or_sequence(changes, spec))
        versions = timeline.with_neighbours(
            timeline.place(versions), [sequence_col], _PREVIOUS, _NEXT, sliced_changes
        )
        versions = versions.withColumn(VALID_FROM, column(sequence_col))
    else:
        ignored_cols = {*untracked, *spec.order} - set(spec.keys)
        tracked_cols = [name for name in changes.columns if name not in ignored_cols]
        versions = _merge_unchanged_versions(
            *build_version_timeline(changes, spec), sequence_col, tracked_cols
        )
    return versions.select(
        *map(column, changes.columns),
        VALID_FROM,
        col(_NEXT)[sequence_col].alias(VALID_TO),
    )


def is_current() -> Column:
    """Return a predicate that matches the current (open-ended) version."""
    return isnull(VALID_TO)


def valid_at(as_of: Column) -> Column:
    """Return a predicate that matches the version in effect at `as_of`."""
    return (col(VALID_FROM) <= as_of) & (is_current() | (as_of < col(VALID_TO)))


def _drop_null_key_or_sequence(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    for name in (*spec.keys, spec.sequence):
        changes = changes.filter(column(name).isNotNull())
    return changes


def _fit_version_timeline(
    changes: DataFrame, spec: ChangeSpec
) -> tuple[Timeline, DataFrame]:
    changes = _drop_null_key_or_sequence(changes, spec)
    timeline = Timeline.fit(changes, spec.keys, [spec.sequence])
    if timeline.cuts is None:
        # There are no hot keys even counting duplicates, so deduplication and the windows can share one shuffle.
        changes = changes.repartition(*map(column, spec.keys))
    return timeline, deduplicate_changes(changes, spec)


def _merge_unchanged_versions(
    timeline: Timeline, versions: DataFrame, sequence_col: str, tracked_cols: list[str]
) -> DataFrame:
    """For each run of rows with equal `tracked_cols`, set `valid_from` to the run's start on the last row only."""
    versions = versions.withColumn(_TRACKED, struct(*map(column, tracked_cols)))
    versions = timeline.with_neighbours(
        versions, [sequence_col, _TRACKED], _PREVIOUS, _NEXT
    )
    is_run_start = ~col(_TRACKED).eqNullSafe(col(_PREVIOUS)[_TRACKED])
    is_run_end = ~col(_TRACKED).eqNullSafe(col(_NEXT)[_TRACKED])
    versions = versions.withColumn(VALID_FROM, when(is_run_start, column(sequence_col)))
    return timeline.fill_forward(versions, VALID_FROM).withColumn(
        VALID_FROM, when(is_run_end, col(VALID_FROM))
    )
