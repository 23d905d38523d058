"""External catalog tables. Metadata is also stored alongside the data, so catalog entries can be restored."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlake import files
from playlake.functions.names import quoted, to_sql_literal
from playlake.lakehouse import Table
from playlake.schemas import require_matching_types, merge_schemas

# File formats that preserve all data types and support adding columns.
FORMATS = ("parquet", "orc")
# Both formats support this codec, and it produces smaller files than Parquet's default.
COMPRESSION = "zstd"


def utc_timestamp() -> str:
    """Return the current UTC time as a string that sorts chronologically and is safe in folder names."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def register(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    file_format: str | None = None,
) -> str:
    """Merge `schema` into the stored schema, register the table's data folder, and return its file format.

    Schema evolution is additive only. The format is fixed at creation and defaults to Parquet unless
    `file_format` is given. Registration is skipped while the schema is empty.
    """
    state = files.JobState(spark, f"{table.folder}/columns")
    metadata = state.read()
    table_format = (
        metadata.get("format", FORMATS[0]) if metadata else file_format or FORMATS[0]
    )
    if table_format not in FORMATS or file_format not in (None, table_format):
        raise ValueError(
            f"the format of {table.name} must be {table_format if metadata else FORMATS}, not {file_format}"
        )
    existing_schema = StructType.fromJson(metadata) if metadata else StructType()
    require_matching_types(existing_schema, schema, table.name)
    if (merged_schema := merge_schemas(existing_schema, schema)) != existing_schema:
        state.write({**merged_schema.jsonValue(), "format": table_format})
    if merged_schema:
        register_external_table(spark, table, merged_schema, table.data, table_format)
    return table_format


def register_external_table(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    location: str,
    file_format: str = FORMATS[0],
    partition: str = "",
) -> None:
    """Create an external table, or evolve its existing catalog entry to a wider `schema`.

    With a `partition` column, the caller must add the partitions afterwards. Unpartitioned tables are read recursively.
    """
    if spark.catalog.tableExists(table.name):
        existing_schema = spark.table(table.name).drop(partition).schema
        if (
            existing_schema.simpleString()
            == schema[: len(existing_schema)].simpleString()
        ):
            if new_columns := schema[len(existing_schema) :]:
                spark.sql(
                    f"ALTER TABLE {table.name} ADD COLUMNS ({new_columns.toDDL()})"
                )
            return
        # The catalog cannot add nested fields, so drop and recreate the table.
        _unregister_table(spark, table)
    files.make_folder(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(table.database)} LOCATION {to_sql_literal(table.parent_folder)}"
    )
    layout_clause = (
        f"PARTITIONED BY ({partition} BIGINT)"
        if partition
        else "OPTIONS (recursiveFileLookup 'true')"
    )
    spark.sql(
        f"CREATE TABLE {table.name} ({schema.toDDL()}) USING {file_format} {layout_clause} LOCATION {to_sql_literal(location)}"
    )


def publish(df: DataFrame, table: Table, batch_id: int | None = None) -> DataFrame:
    """Overwrite the table with `df` and return the published table.

    The data is written to a new snapshot folder before the catalog is updated, so readers never see a partial write
    and a failed run leaves the previous snapshot in place. Streaming writers can record the snapshot's `batch_id`.
    """
    spark = df.sparkSession
    snapshot_path = files.make_owned_folder(
        spark, f"{table.folder}/snapshots", utc_timestamp()
    )
    df.write.parquet(snapshot_path, "append")
    schema = merge_schemas(StructType(), df.schema).jsonValue()
    get_publish_state(spark, table).write(
        {
            "snapshot": snapshot_path.rpartition("/")[2],
            "schema": schema,
            "batch_id": batch_id,
        }
    )
    register_published(spark, table)
    return spark.table(table.name)


def get_publish_state(spark: SparkSession, table: Table) -> files.JobState:
    """Return the state that holds a published table's current `snapshot` name, `schema` and `batch_id`."""
    return files.JobState(spark, f"{table.folder}/published")


def register_published(spark: SparkSession, table: Table) -> None:
    """Point the table's catalog entry at its current snapshot, if it has one."""
    if not (metadata := get_publish_state(spark, table).read()):
        return
    schema = StructType.fromJson(metadata["schema"])
    snapshot_path = f"{table.folder}/snapshots/{metadata['snapshot']}"
    if spark.catalog.tableExists(table.name):
        _require_external(spark, table)
        if spark.table(table.name).schema.simpleString() == schema.simpleString():
            spark.sql(
                f"ALTER TABLE {table.name} SET LOCATION {to_sql_literal(snapshot_path)}"
            )
            return
        _unregister_table(spark, table)
    register_external_table(spark, table, schema, snapshot_path)


def read_parquet_path(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files under `path` with schema merging, bypassing the catalog."""
    return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(path)


def _require_external(spark: SparkSession, table: Table) -> None:
    if spark.catalog.getTable(table.name).tableType != "EXTERNAL":
        raise ValueError(f"the name {table.name} is taken by a view or a managed table")


def _unregister_table(spark: SparkSession, table: Table) -> None:
    """Drop an external table from the catalog without deleting its files."""
    _require_external(spark, table)
    spark.sql(f"DROP TABLE {table.name}")
