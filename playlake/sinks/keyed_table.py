"""SCD type 1 and type 2 tables, maintained incrementally on plain Parquet.

A merge looks up the stored rows for the incoming keys, reconciles them with the changes, and appends the new or
updated rows. Merges are idempotent, so an interrupted merge can safely be retried.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from playlake.functions.names import column, quoted
from playlake.lakehouse import Table
from playlake.operators import scd
from playlake.operators.dedup import content_hash
from playlake.operators.expectations import (
    QualityReport,
    Rules,
    check,
    expect_all_or_drop,
)
from playlake.scratch import MaterializedFrame
from playlake.sinks.batch_table import PREVIOUS_COLUMN, BatchTable

logger = logging.getLogger(__name__)

# Rules that every keyed table enforces: a change must have a non-null key and sequence value.
HAS_KEY = "has_key"
HAS_SEQUENCE = "has_sequence"

_IS_MARKER = "_is_delete_marker"
_IS_NEW = "_merge_is_new"
_CONTENT = "_merge_content"


@dataclass(frozen=True)
class ScdTable:
    """A table with the latest row per key (SCD type 1) or each key's history (type 2, see `scd.history`).

    If a change ties with the stored row under `versioning`, the change takes precedence.

    A change matching the SQL predicate `deletes` is a tombstone: it deletes the key's row or closes its open version.
    Tombstones are hidden from readers but retained, so that an older, late-arriving change cannot restore the key.
    """

    spark: SparkSession
    table: Table
    versioning: scd.ChangeSpec
    scd_type: int = 1
    untracked: Collection[str] | None = None
    rules: Rules = field(default_factory=dict)
    deletes: str | None = None

    def __post_init__(self) -> None:
        if self.scd_type not in (1, 2):
            raise ValueError(f"scd_type must be 1 or 2, not {self.scd_type!r}")
        if self.scd_type == 1 and self.untracked is not None:
            raise ValueError("only a type 2 table has untracked columns")
        if reserved := {HAS_KEY, HAS_SEQUENCE} & set(self.rules):
            raise ValueError(f"the rule names {sorted(reserved)} are reserved")

    @property
    def storage(self) -> BatchTable:
        keys = list(self.versioning.keys)
        view_filter = f"NOT {_IS_MARKER}"
        if self.scd_type == 2:
            keys = [*keys, self.versioning.sequence]
            view_filter = f"{view_filter} AND {scd.VALID_FROM} IS NOT NULL"
        return BatchTable(self.spark, self.table, keys, [_IS_MARKER], view_filter)

    def read(self) -> DataFrame:
        return self.spark.table(self.table.name)

    def register(self, changes_df: DataFrame) -> None:
        """Create the catalog table from the schema of `changes_df`, or add any new columns to it."""
        metadata_columns = {_IS_MARKER: lit(False)}
        if self.scd_type == 2:
            metadata_columns |= dict.fromkeys(
                (scd.VALID_FROM, scd.VALID_TO), column(self.versioning.sequence)
            )
        self.storage.register(changes_df.withColumns(metadata_columns).schema)

    def merge(self, changes_df: DataFrame) -> QualityReport:
        """Apply a batch of changes and report the rejected rows. `changes_df` is evaluated more than once."""
        rules = {
            HAS_KEY: " AND ".join(
                f"{quoted(key)} IS NOT NULL" for key in self.versioning.keys
            ),
            HAS_SEQUENCE: f"{quoted(self.versioning.sequence)} IS NOT NULL",
            **self.rules,
        }
        report = check(changes_df, rules)
        self.register(changes_df)
        if report.rows_read > report.rows_rejected:
            is_tombstone = expr(self.deletes or "false").eqNullSafe(True)
            valid_df = expect_all_or_drop(changes_df, rules).withColumn(
                _IS_MARKER, is_tombstone
            )
            if self.scd_type == 2:
                self._extend_histories(valid_df)
            elif self._may_be_stale(valid_df):
                self.storage.append(
                    self.storage.winners(valid_df, self.versioning).drop(
                        PREVIOUS_COLUMN
                    )
                )
            else:
                self.storage.append(scd.get_latest_records(valid_df, self.versioning))
        if null_sequence_count := report.failures[HAS_SEQUENCE]:
            logger.warning(
                "%s: skipped %d rows without %s",
                self.table.name,
                null_sequence_count,
                self.versioning.sequence,
            )
        return report

    def _may_be_stale(self, changes_df: DataFrame) -> bool:
        """Return whether any change is at or below the highest stored sequence value.

        Strictly newer changes, such as those extracted with a high-water mark, need no lookup.
        """
        if not self.storage.folders:
            return False
        sequence = column(self.versioning.sequence)
        stored_max_df = self.storage.all_rows().agg(F.max(sequence).alias("newest"))
        incoming_min_df = changes_df.agg(F.min(sequence))
        return not stored_max_df.filter(
            col("newest") >= incoming_min_df.scalar()
        ).isEmpty()

    def _extend_histories(self, changes_df: DataFrame) -> None:
        """Append the new versions and any stored versions whose validity interval changes as a result."""
        interval = struct(scd.VALID_FROM, scd.VALID_TO)
        storage = self.storage
        materialized = None
        row_hash = lit(0) if self.versioning.tie_break else content_hash(changes_df)
        versions_df = changes_df.withColumns({_IS_NEW: lit(True), _CONTENT: row_hash})
        is_changed = isnotnull(_IS_NEW)
        if storage.folders:
            stored_df = storage.rows_for(
                changes_df.select(*map(column, self.versioning.keys))
            )
            materialized = MaterializedFrame(
                stored_df.withColumn(PREVIOUS_COLUMN, interval).drop(
                    scd.VALID_FROM, scd.VALID_TO
                )
            )
            versions_df = materialized.rows.unionByName(
                versions_df, allowMissingColumns=True
            )
            is_changed |= ~interval.eqNullSafe(col(PREVIOUS_COLUMN))
        spec = replace(
            self.versioning, tie_break=(*self.versioning.tie_break, _IS_NEW, _CONTENT)
        )
        untracked = (
            None
            if self.untracked is None
            else {*self.untracked, *({PREVIOUS_COLUMN} & set(versions_df.columns))}
        )
        upserts_df = scd.with_validity_intervals(versions_df, spec, untracked).filter(
            is_changed
        )
        storage.append(upserts_df.drop(_IS_NEW, _CONTENT, PREVIOUS_COLUMN))
        if materialized:
            materialized.release()
