"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from playlake.lakehouse import Lakehouse
from playlake.replays.reports import create_report_df
from playlake.session import build_session, clone_session
from tests.made_up_tables import write_tables

pytest.register_assert_rewrite("tests.comparison")

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def application(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start the shared Spark session with task retries enabled, as on a cluster."""
    base_dir = tmp_path_factory.mktemp("spark")
    # The suite runs many short jobs, which are fastest with only the JVM's C1 compiler enabled.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={base_dir}/derby.log"
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": f"{base_dir}/shared",
            "spark.driver.extraJavaOptions": java_options,
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spark(application: SparkSession) -> SparkSession:
    """Return a cloned session that the test can reconfigure. It uses few partitions, as most inputs are small."""
    return clone_session(
        application,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, *rows: create_report_df(spark, rows, schema)


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.temporary(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), loads=())


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(f"{request.param}_dir")
