"""Test helpers for building and comparing rows, feeding streams and injecting job failures."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from playlake.lakehouse import Table
from playlake.sinks import catalog


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 2025-01-01 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-01-01 {text}"
    ).replace(tzinfo=UTC)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = Counter(collect_rows(df))
    assert actual == Counter(
        expected
    ), f"surplus {actual - Counter(expected)}, missing {Counter(expected) - actual}"


def append_and_read_stream(table: Table, df: DataFrame) -> DataFrame:
    """Append rows to a table and return the table as a streaming DataFrame."""
    df.write.parquet(table.data, "append")
    catalog.register(df.sparkSession, table, df.schema)
    return df.sparkSession.readStream.table(table.name)


def unregister_tables(spark: SparkSession, prefix: str) -> None:
    """Drop a lake's tables and views from the catalog to simulate a new Spark application."""
    for database in spark.catalog.listDatabases(f"{prefix}*"):
        for table in spark.catalog.listTables(database.name):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {database.name}.{table.name}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `df.collect()`, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stopped_at(owner: object, name: str, finished: bool = False) -> Iterator[None]:
    """Inject a failure into `owner.name` and expect the block to raise it. If `finished`, run the real call first."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if finished:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "stopped by the test" in f"{exc_info.value} {exc_info.value.__cause__}"
