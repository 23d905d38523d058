"""Fixtures that build DataFrames of synthetic documents and embeddings."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlake.llm.tokens import Vocabulary

# Column names that the operators use internally. They are added to every test input to catch name collisions.
CONFLICTING_COLUMNS = (
    "id node size count copies draw digest fingerprint host part site line pattern key score tile cells toxic "
    "start length sequence_id _site _drawers _decision _digest _copy a.b"
).split()


@pytest.fixture
def cluttered(frame) -> Callable[..., DataFrame]:
    return lambda schema, rows: frame(schema, *rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


@pytest.fixture
def documents(cluttered) -> Callable[..., DataFrame]:
    """Return a factory that builds a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    return lambda rows: cluttered(
        "doc_id long, text string, source string", [(*row, None)[:3] for row in rows]
    )


@pytest.fixture
def embeddings(cluttered) -> Callable[..., DataFrame]:
    return lambda rows: cluttered("vec_id long, embedding array<float>", rows)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(end_id=2)
