"""The source system interface used by ingestion."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from playlake.sources.marks import newer_than


class Source(Protocol):
    def changed_rows(
        self, schema: str, table: str, change_column: str, watermark: str | None
    ) -> DataFrame:
        """Return all columns of the rows whose `change_column` is strictly greater than `watermark`."""


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by a function that returns a DataFrame for a given schema and table name."""

    read: Callable[[str, str], DataFrame]

    def changed_rows(
        self, schema: str, table: str, change_column: str, watermark: str | None
    ) -> DataFrame:
        return newer_than(self.read(schema, table), change_column, watermark)
