"""Tables stored as one folder of plain Parquet per batch.

Each batch is written to a new folder and recorded in the table metadata, then a single statement replaces the view
that readers query. Files are immutable, so write cost depends only on the batch size, running queries keep a
consistent snapshot, and an interrupted write leaves the table unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from playlake import files
from playlake.functions.names import column, quoted, to_sql_literal
from playlake.lakehouse import Table
from playlake.operators.bloom import might_match
from playlake.operators.dedup import keep_latest
from playlake.operators.scd import ChangeSpec, get_latest_records
from playlake.schemas import require_matching_types, merge_schemas
from playlake.sinks import catalog

PREVIOUS_COLUMN = "_previous"
_PARTITION_COLUMN = "_part"

# Below this size, shuffling the table is cheaper than the extra jobs needed to avoid the shuffle.
SMALL_TABLE_BYTES_SETTING = "spark.playlake.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 8 * 2**20
# A rewrite is due once the later partitions exceed this fraction of the oldest partition's row count.
REWRITE_FRACTION = 0.1


@dataclass(frozen=True)
class _TableMetadata:
    """The table's schema, its active folders (partitions numbered from `first`) and the last committed batch ID."""

    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = field(default_factory=list)
    first: int = 0
    last_batch: int = -1

    @property
    def last(self) -> int:
        return self.first + len(self.folders) - 1


@dataclass(frozen=True)
class BatchTable:
    """A table exposed as a view over the external table `<name>_batches`. Concurrent writers are not supported.

    If `identity` key columns are given, a row supersedes rows with the same key in earlier batches. Keys must be
    non-null and unique within a batch. The view excludes superseded rows, rows that fail the SQL predicate `shown`,
    and the `hidden` columns. Reads slow down as batches accumulate, until `compact` merges them into one.
    """

    spark: SparkSession
    table: Table
    identity: Sequence[str] = ()
    hidden: Sequence[str] = ()
    shown: str = "true"

    @classmethod
    def stored_at(cls, spark: SparkSession, table: Table) -> "BatchTable | None":
        """Load the table from the metadata in its folder, or return None if there is no such metadata."""
        state = cls(spark, table)._state.read()
        return cls(spark, table, **state["view"]) if state else None

    @property
    def folders(self) -> list[str]:
        """The paths of the active folders, oldest first."""
        return [f"{self.table.data}/{name}" for name in self._layout().folders]

    @property
    def last_batch(self) -> int:
        return self._layout().last_batch

    def register(self, schema: StructType) -> None:
        """Merge `schema` into the stored schema and register the table, unless it has no columns."""
        current = self._layout()
        if merged_schema := self._widened(current, schema):
            self._switch(current, replace(current, schema=merged_schema))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df`. Streaming writers pass `batch_id` to make retries idempotent."""
        current = self._layout()
        updated = replace(current, schema=self._widened(current, df.schema))
        if batch_id is None:
            updated = replace(updated, folders=[*current.folders, self._write(df)])
        elif batch_id > current.last_batch:
            updated = replace(
                updated,
                folders=[*current.folders, self._write(df)],
                last_batch=batch_id,
            )
        self._switch(current, updated)

    def rewrite(self, df: DataFrame, batch_id: int) -> None:
        """Like `append`, but overwrite the table's contents. Old folders are retained for running queries."""
        updated = current = self._layout()
        if batch_id > current.last_batch:
            updated = _TableMetadata(
                self._widened(current, df.schema),
                [self._write(df)],
                current.last + 1,
                batch_id,
            )
        self._switch(current, updated)

    def is_due_for_rewrite(self, new_df: DataFrame) -> bool:
        """Return whether `new_df` would leave so many appended rows that every read shuffles the table to deduplicate."""
        if self._is_small:
            return False
        base_count = (
            self.all_rows()
            .filter(col(_PARTITION_COLUMN) == self._layout().first)
            .count()
        )
        return (
            self.all_rows().count() - base_count + new_df.count()
            > REWRITE_FRACTION * base_count
        )

    def all_rows(self) -> DataFrame:
        """Return all rows in the active folders, including superseded rows, with their partition numbers."""
        return self.spark.table(self._batches.name).filter(
            col(_PARTITION_COLUMN) >= self._layout().first
        )

    def rows(self) -> DataFrame:
        """Return the current rows of a registered table, including the rows and columns that the view hides."""
        return self.spark.sql(self._standing(self._layout()))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, whose columns must be a subset of `identity`.

        Only the matching rows are deduplicated.
        """
        stored_df = self.all_rows()
        if not self._is_small:
            stored_df = stored_df.filter(might_match(stored_df, keys_df))
        matched_df = stored_df.join(
            keys_df.distinct(), keys_df.columns, "left_semi"
        ).select(*map(column, stored_df.columns))
        return keep_latest(matched_df, self.identity, [_PARTITION_COLUMN]).drop(
            _PARTITION_COLUMN
        )

    def newest_rows(self) -> DataFrame:
        """Return the rows in the most recently written folder."""
        return self.spark.read.schema(self._layout().schema).parquet(*self.folders[-1:])

    def winners(
        self, changes_df: DataFrame, spec: ChangeSpec, remembered: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest change for each key, dropping changes older than the key's current row.

        The `PREVIOUS_COLUMN` struct holds that row's ordering and `remembered` columns, and is null for a new key.
        """
        keys = list(spec.keys)
        latest_df = get_latest_records(changes_df, spec)
        previous = struct(*map(column, [*spec.order, *remembered]))
        if not self.folders:
            return latest_df.withColumn(PREVIOUS_COLUMN, when(lit(False), previous))
        current_df = self.rows_for(changes_df.select(*map(column, keys)))
        current_df = current_df.select(
            *map(column, keys), previous.alias(PREVIOUS_COLUMN)
        )
        is_stale = struct(*map(column, spec.order)) < struct(
            *(col(PREVIOUS_COLUMN)[name] for name in spec.order)
        )
        joined_df = latest_df.join(current_df, keys, "left").select(
            *map(column, latest_df.columns), PREVIOUS_COLUMN
        )
        return joined_df.filter(~is_stale)

    def compact(self) -> None:
        """Compact the current rows into a single folder of large files that supersedes all other folders."""
        self.register(StructType())
        current = self._layout()
        if len(current.folders) > 1:
            df = self.rows().hint("rebalance")
            folder = self._write(
                df.sortWithinPartitions(*map(column, self.identity))
                if self.identity
                else df
            )
            self._switch(
                current, replace(current, folders=[folder], first=current.last + 1)
            )
            old_partitions = ", ".join(
                f"PARTITION ({_PARTITION_COLUMN} = {part})"
                for part in range(current.first, current.last + 1)
            )
            self.spark.sql(
                f"ALTER TABLE {self._batches.name} DROP IF EXISTS {old_partitions}"
            )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by compaction or orphaned by an interrupted write."""
        all_folders = (
            f"{self.table.data}/{entry.name}"
            for entry in files.list_folder(self.spark, self.table.data)
        )
        return sorted(set(all_folders) - set(self.folders))

    @property
    def _batches(self) -> Table:
        return replace(self.table, short_name=f"{self.table.short_name}_batches")

    @property
    def _is_small(self) -> bool:
        limit = int(
            self.spark.conf.get(
                SMALL_TABLE_BYTES_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)
            )
        )
        cumulative_sizes = accumulate(
            files.total_bytes(self.spark, folder) for folder in self.folders
        )
        return all(size < limit for size in cumulative_sizes)

    @property
    def _state(self) -> files.JobState:
        return files.JobState(self.spark, f"{self.table.folder}/layout")

    @property
    def _view(self) -> dict:
        return {
            "identity": list(self.identity),
            "hidden": list(self.hidden),
            "shown": self.shown,
        }

    def _layout(self) -> _TableMetadata:
        if not (state := self._state.read()):
            return _TableMetadata()
        if state.get("view") != self._view:
            raise ValueError(
                f"{self.table.name} was declared as {state.get('view')}; a change needs a rebuild"
            )
        return _TableMetadata(
            StructType.fromJson(state["schema"]),
            state["folders"],
            state["first"],
            state["last_batch"],
        )

    def _widened(self, metadata: _TableMetadata, schema: StructType) -> StructType:
        require_matching_types(metadata.schema, schema, self.table.name)
        return merge_schemas(metadata.schema, schema)

    def _write(self, df: DataFrame) -> str:
        folder = files.make_owned_folder(
            self.spark, self.table.data, catalog.utc_timestamp()
        )
        df.write.parquet(folder, "append", compression=catalog.COMPRESSION)
        return folder.rpartition("/")[2]

    def _standing(self, metadata: _TableMetadata) -> str:
        """Build the SQL query for the current rows.

        The oldest partition is the large one, so it is only anti-joined against later keys and never ranked.
        """
        batches_table = self._batches.name
        column_list = ", ".join(map(quoted, metadata.schema.names))
        if not self.identity or len(metadata.folders) < 2:
            return f"SELECT {column_list} FROM {batches_table} WHERE {_PARTITION_COLUMN} BETWEEN {metadata.first} AND {metadata.last}"
        key_list = ", ".join(map(quoted, self.identity))
        later_batches = f"{batches_table} WHERE {_PARTITION_COLUMN} BETWEEN {metadata.first + 1} AND {metadata.last}"
        return f"""
            SELECT {column_list} FROM {batches_table} LEFT ANTI JOIN (SELECT {key_list} FROM {later_batches}) USING ({key_list})
            WHERE {_PARTITION_COLUMN} = {metadata.first}
            UNION ALL
            SELECT {column_list}
            FROM (SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY {_PARTITION_COLUMN} DESC) AS _age FROM {later_batches})
            WHERE _age = 1"""

    def _switch(self, current: _TableMetadata, updated: _TableMetadata) -> None:
        """Commit the metadata, then sync the catalog, even if a failure or restart left it several commits behind."""
        if updated != current:
            self._state.write(
                {
                    **vars(updated),
                    "schema": updated.schema.jsonValue(),
                    "view": self._view,
                }
            )
        spark, batches_table = self.spark, self._batches
        summary = f"Folders {updated.first} to {updated.last} with {updated.schema.simpleString().count(':')} fields"
        existing_view = spark.catalog.tableExists(
            self.table.name
        ) and spark.catalog.getTable(self.table.name)
        if existing_view and existing_view.description == summary:
            return
        catalog.register_external_table(
            spark,
            batches_table,
            updated.schema,
            self.table.data,
            partition=_PARTITION_COLUMN,
        )
        if updated.folders:
            locations = (
                to_sql_literal(f"{self.table.data}/{name}") for name in updated.folders
            )
            partitions = (
                f"PARTITION ({_PARTITION_COLUMN} = {part}) LOCATION {location}"
                for part, location in enumerate(locations, updated.first)
            )
            spark.sql(
                f"ALTER TABLE {batches_table.name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        column_list = ", ".join(
            quoted(name) for name in updated.schema.names if name not in self.hidden
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.table.name} COMMENT {to_sql_literal(summary)}"
            f" AS SELECT {column_list} FROM ({self._standing(updated)}) WHERE {self.shown}"
        )
