"""Bronze folders: one immutable subfolder of Snappy Parquet per extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from playlake import files
from playlake.lakehouse import WATERMARK_FOLDER_SUFFIX, Lakehouse
from playlake.sinks.catalog import utc_timestamp


def land(extract_df: DataFrame, lake: Lakehouse, table: str) -> str:
    """Write an extract to a new bronze subfolder named by table and UTC timestamp, and return that name."""
    extract_name = f"{table}_{utc_timestamp()}"
    extract_df.write.parquet(
        f"{lake.bronze(table)}/{extract_name}", compression="snappy"
    )
    return extract_name


def read_bronze(
    spark: SparkSession, lake: Lakehouse, table: str, schema: StructType
) -> DataFrame:
    """Read all bronze extracts for the table."""
    folders = [lake.bronze(table)] if table in list_bronze_tables(spark, lake) else []
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def extract_name_column() -> Column:
    """Return a column that derives the extract name from the file path of each `read_bronze` row."""
    return substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)


def list_bronze_tables(spark: SparkSession, lake: Lakehouse) -> list[str]:
    """List the names of all tables that have a bronze folder."""
    entries = files.list_folder(spark, lake.bronze_root)
    return [
        entry.name
        for entry in entries
        if entry.is_folder and not entry.name.endswith(WATERMARK_FOLDER_SUFFIX)
    ]
