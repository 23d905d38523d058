"""Reference SQL that defines the expected query results.

Each query expressible in SQL has a `<function name>.sql` file next to its module, written in the DuckDB dialect
against views named after the source tables. The tests compare each query with its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(query: Callable) -> str:
    """Read the reference SQL for a query function."""
    return (
        Path(inspect.getfile(query))
        .with_name(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
