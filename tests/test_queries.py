"""Tests that compare queries with their reference SQL on sample, edge-case and empty tables."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import playlake
from playlake.expected import expected_sql
from playlake.operators.timeline import MIN_SLICE_ROWS_SETTING
from tests.comparison import assert_tables_equal, run_sql

# Force the edge-case tables through the large-table code paths and expose any dependence on the session time zone.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def resolve_query(sql_path: Path) -> Callable:
    """Return the query function with the same name as the SQL file, defined in a module in the same directory."""
    names = (
        f"playlake.{sql_path.parent.name}.{module.name}"
        for module in pkgutil.iter_modules([sql_path.parent])
    )
    candidates = (
        (name, getattr(importlib.import_module(name), sql_path.stem, None))
        for name in names
    )
    (query,) = (
        function
        for name, function in candidates
        if getattr(function, "__module__", None) == name
    )
    return query


# The corpus queries read different tables and are checked against their reference SQL in their own directory.
SQL_FILES = [
    path
    for path in sorted(Path(playlake.__file__).parent.rglob("*.sql"))
    if path.parent.name != "llm"
]
QUERIES = [resolve_query(sql_path) for sql_path in SQL_FILES]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def running(request, application) -> Iterator[tuple[str, dict[Callable, Future]]]:
    """Run the selected queries in a thread pool, since each spends most of its time waiting on small Spark jobs."""
    spark = application.newSession()
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    if request.param == "awkward":
        for name, value in LARGE_DATA_SETTINGS.items():
            spark.conf.set(name, value)
    cases = [getattr(item, "callspec", None) for item in request.session.items]
    queries = [
        case.params["query"]
        for case in cases
        if case and case.params.get("running") == request.param
    ]
    pool = ThreadPoolExecutor(5)
    yield data_dir, {
        query: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(running, query):
    data_dir, futures = running
    assert_tables_equal(futures[query].result(), run_sql(expected_sql(query), data_dir))
