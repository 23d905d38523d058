"""Intermediate results, materialized in shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playlake import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, application-scoped folder inside the shared folder and return its path."""
    return files.make_temporary_folder(
        spark, get_shared_folder(spark), f"playlake-{label}"
    )


class MaterializedFrame:
    """A DataFrame written as Parquet to a new scratch folder, with named metrics observed during the write.

    Reading `rows` back truncates the lineage, gives every consumer the same data, and provides the planner
    with accurate size statistics for broadcast decisions.
    """

    def __init__(self, df: DataFrame, **metrics: Column) -> None:
        spark = df.sparkSession
        observation = Observation()
        self._folder = create_scratch_folder(spark, "step")
        if metrics:
            df = df.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        df.write.parquet(f"{self._folder}/rows")
        self.rows = spark.read.schema(df.schema).parquet(f"{self._folder}/rows")
        self.measured = observation.get if metrics else {}

    @property
    def stored_bytes(self) -> int:
        return files.total_bytes(self.rows.sparkSession, self._folder)

    def release(self) -> None:
        """Delete the files now rather than at application exit. `rows` must not be read afterwards."""
        files.remove_owned_folder(self.rows.sparkSession, self._folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back. The files are kept until the application exits."""
    return MaterializedFrame(df).rows


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the values of the named aggregate metrics."""
    materialized = MaterializedFrame(df, **metrics)
    return materialized.rows, materialized.measured
