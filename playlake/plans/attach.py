"""Re-register a lakehouse's tables in a new Spark application.

Without a metastore, Spark uses an in-memory catalog that starts empty. Data, schemas and job state are all
persisted in storage, so only the table names need to be registered again.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from playlake import files
from playlake.lakehouse import Lakehouse
from playlake.sinks import catalog
from playlake.sinks.batch_table import BatchTable


def register_lake_tables(spark: SparkSession, lake: Lakehouse) -> None:
    """Register every appended, merged and published table under the lake's root. No rows are read or written."""
    for layer in (lake.silver, lake.gold):
        for entry in files.list_folder(spark, layer("").parent_folder):
            table = layer(entry.name)
            catalog.register(spark, table, StructType())
            catalog.register_published(spark, table)
            if batch_table := BatchTable.stored_at(spark, table):
                batch_table.register(StructType())
