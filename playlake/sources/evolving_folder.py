"""A streaming source over a Parquet folder whose schema is inferred, persisted and evolved across runs."""

import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake import files
from playlake.operators.rescue import RESCUED_DATA_COLUMN, conform_to_schema
from playlake.schemas import merge_schemas

Result = TypeVar("Result")

# By default Spark skips files a week older than the newest it has seen; copied files can be that old.
_MAX_FILE_AGE = "36500d"
_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{},"})
# Extract folders written by ingestion. Their names sort chronologically, and they are immutable once written.
_EXTRACT_NAME_PATTERN = re.compile(r"[^/]*_\d{8}T\d{12}Z")


@dataclass
class _ReadProgress:
    """The input processed so far: the extracts up to `cursor`, except those `unfinished`, and any other `files`."""

    cursor: str = ""
    extracts: int = 0
    unfinished: list[str] = field(default_factory=list)
    files: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class _SchemaGroup:
    """Files or extracts with no column type conflicts. Paths are relative to the source folder."""

    paths: Sequence[str]
    schema: StructType


@dataclass(frozen=True)
class EvolvingFolderReader:
    """Streams each file under `folder` once, conformed to the schema stored in `state`.

    The initial schema is `declared`, or is inferred from the first files. New columns and nested fields are added
    as they appear, and are null for files that lack them. Fields are never dropped or retyped: values whose type
    has drifted are cast, and those that cannot be cast go to `_rescued_data`.

    Each run opens only the extracts after a stored cursor. Everything else in the folder is listed recursively.
    """

    spark: SparkSession
    folder: str
    state: files.JobState
    declared: StructType | None = None

    def stored_schema(self) -> StructType | None:
        state = self.state.read()
        return StructType.fromJson(state["schema"]) if state else self.declared

    def drain(self, consume: Callable[[DataFrame, DataFrame], Result]) -> list[Result]:
        """Call `consume(stream, pending)`, which must process all pending input using its own checkpoint.

        `pending` holds the new rows as a batch DataFrame, so they can be inspected up front. A Parquet stream has a
        fixed schema, so if the new files have conflicting types, `consume` is called once per compatible group,
        oldest first. It is not called while the schema is empty.
        """
        state, results = self.state.read(), []
        target_schema = (
            StructType.fromJson(state["schema"])
            if state
            else self.declared or StructType()
        )
        progress = _ReadProgress(**state.get("progress", {}))
        new_paths, next_progress = self._look_for_news(progress)
        # After an interrupted run, the checkpoint replays its last files, which need their originally inferred types.
        retry_groups = (
            [_SchemaGroup(state["reading"], StructType.fromJson(state["last_files"]))]
            if state.get("reading")
            else []
        )
        retry_paths = set(state.get("reading", ()))
        groups = retry_groups + self._agreeing_groups(
            [path for path in new_paths if path not in retry_paths]
        )

        for group in groups or [_SchemaGroup([], target_schema)]:
            target_schema = merge_schemas(
                target_schema,
                StructType([f for f in group.schema if f.name != RESCUED_DATA_COLUMN]),
            )
            if not target_schema.fields:
                return results
            if group.paths:
                in_flight = {
                    "reading": group.paths,
                    "last_files": group.schema.jsonValue(),
                }
                self.state.write(
                    {
                        "schema": target_schema.jsonValue(),
                        "progress": asdict(progress),
                        **in_flight,
                    }
                )
            results.append(consume(*self._read(group, target_schema)))
        if groups or next_progress != progress or not state:
            self.state.write(
                {"schema": target_schema.jsonValue(), "progress": asdict(next_progress)}
            )
        return results

    def _look_for_news(
        self, progress: _ReadProgress
    ) -> tuple[list[str], _ReadProgress]:
        """Return the unprocessed extracts and files, oldest first, and the progress to commit after reading them."""
        names = files.list_names(self.spark, self.folder)
        extracts = list(filter(_EXTRACT_NAME_PATTERN.fullmatch, names))
        # If a late extract sorts before the cursor, rescan all extracts. The checkpoint skips those already processed.
        cursor = (
            progress.cursor
            if sum(name <= progress.cursor for name in extracts) <= progress.extracts
            else ""
        )
        pending_extracts = [
            name for name in extracts if name > cursor or name in progress.unfinished
        ]
        unfinished = [
            name
            for name in pending_extracts
            if not files.is_finished(self.spark, f"{self.folder}/{name}")
        ]
        committed_files = files.list_committed_files(
            self.spark, self.folder, set(names) - set(extracts), known=progress.files
        )
        new_files = sorted(set(committed_files) - set(progress.files))
        new_files.sort(
            key=lambda path: files.modified_ms(self.spark, f"{self.folder}/{path}")
        )
        new_paths = [
            *(name for name in pending_extracts if name not in unfinished),
            *new_files,
        ]
        return new_paths, _ReadProgress(
            max(extracts, default=""), len(extracts), unfinished, committed_files
        )

    def _read(
        self, group: _SchemaGroup, target_schema: StructType
    ) -> tuple[DataFrame, DataFrame]:
        """Return the group as a streaming and a batch DataFrame, both conformed to `target_schema`.

        The stream is limited to the inspected paths, because files that arrive in the meantime may have new columns.
        """
        read_schema = merge_schemas(
            target_schema,
            StructType([f for f in group.schema if f.name != RESCUED_DATA_COLUMN]),
            retype=True,
        )
        escaped_paths = [path.translate(_GLOB_ESCAPES) for path in group.paths]
        if any("/" in path for path in escaped_paths):
            # Hadoop expands braces containing a slash in a separate pass, which consumes one level of escaping.
            escaped_paths = [path.translate(_GLOB_ESCAPES) for path in escaped_paths]
        glob = f"{self.folder}/{{{','.join(escaped_paths)}}}"
        stream_reader = self.spark.readStream.schema(read_schema).options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        batch_reader = self.spark.read.schema(read_schema).options(
            recursiveFileLookup=True
        )
        return conform_to_schema(
            stream_reader.parquet(glob), target_schema
        ), conform_to_schema(
            batch_reader.parquet(*self._in_full(group.paths)), target_schema
        )

    def _agreeing_groups(self, paths: Sequence[str]) -> list[_SchemaGroup]:
        """Split `paths` into groups with compatible schemas.

        Usually one job over the Parquet footers yields a single group. On a type conflict, the list is bisected
        recursively, down to individual files if needed.
        """
        if not paths:
            return []
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        try:
            return [_SchemaGroup(paths, reader.parquet(*self._in_full(paths)).schema)]
        except (PySparkException, Py4JJavaError) as error:
            if "UNABLE_TO_INFER_SCHEMA" in str(error):
                return []
            if len(paths) == 1:
                paths = files.list_committed_files(self.spark, self.folder, paths)
            if "CANNOT_MERGE_SCHEMAS" not in str(error) or len(paths) == 1:
                raise
        middle = len(paths) // 2
        return self._agreeing_groups(paths[:middle]) + self._agreeing_groups(
            paths[middle:]
        )

    def _in_full(self, paths: Sequence[str]) -> list[str]:
        return [f"{self.folder}/{path.translate(_GLOB_ESCAPES)}" for path in paths]
