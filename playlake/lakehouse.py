"""Storage paths and catalog names for the tables in each lakehouse layer."""

import atexit
import uuid
from dataclasses import dataclass, fields, replace
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from playlake.functions.names import quoted
from playlake.scratch import create_scratch_folder

# Bronze folders with this suffix store high-water marks rather than table data.
WATERMARK_FOLDER_SUFFIX = "_cdc"
# Prefix of the Spark config keys (root, prefix and generation) that define a session's lakehouse.
LAKE_SETTINGS = "spark.playlake.lake."

_fallback_lakehouses: dict[str, "Lakehouse"] = {}


@dataclass(frozen=True)
class Table:
    """A catalog table and the folder that stores its data and writer state."""

    database: str
    short_name: str
    parent_folder: str

    @property
    def name(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.short_name)}"

    @property
    def folder(self) -> str:
        return f"{self.parent_folder}/{self.short_name}"

    @property
    def data(self) -> str:
        return f"{self.folder}/data"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def companion(self, role: str) -> "Table":
        """Return a sibling table for the writer's internal use."""
        return replace(self, short_name=f"{self.short_name}_{role}")


@dataclass(frozen=True)
class Lakehouse:
    """Bronze, silver and gold layers under one root. The catalog databases are `<prefix>silver` and `<prefix>gold`.

    Setting `generation` selects separate silver and gold layers, such as `gold_v2`, that share the same bronze layer.
    """

    root: str
    prefix: str = ""
    generation: str = ""

    def __post_init__(self) -> None:
        # Writers resolve relative paths against the working directory, but the catalog uses the warehouse directory.
        if not (self.root.startswith("/") or urlsplit(self.root).scheme):
            raise ValueError(
                f"the root must be an absolute path or a URL, not {self.root!r}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty, uniquely named lakehouse that lasts for the lifetime of the application."""
        lake = cls(
            create_scratch_folder(spark, "lake"), f"lake_{uuid.uuid4().hex[:12]}_"
        )

        def drop_databases() -> None:
            if spark.sparkContext._jsc:
                for database in spark.catalog.listDatabases(f"{lake.prefix}*"):
                    spark.sql(f"DROP DATABASE {quoted(database.name)} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_databases)
        return lake

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Lakehouse":
        """Return the session's configured lakehouse, falling back to one temporary lakehouse per application."""
        settings = {
            field.name: spark.conf.get(LAKE_SETTINGS + field.name, "")
            for field in fields(cls)
        }
        if settings["root"]:
            return cls(**settings)
        app_id = spark.sparkContext.applicationId
        return _fallback_lakehouses.get(app_id) or _fallback_lakehouses.setdefault(
            app_id, cls.temporary(spark)
        )

    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze"

    def bronze(self, table: str) -> str:
        return f"{self.bronze_root}/{table}"

    def mark_file(self, table: str) -> str:
        return f"{self.bronze(table)}{WATERMARK_FOLDER_SUFFIX}/cdc.json"

    def silver(self, table: str) -> Table:
        return self._table("silver", table)

    def gold(self, table: str) -> Table:
        return self._table("gold", table)

    def _table(self, layer: str, table: str) -> Table:
        layer = f"{layer}_{self.generation}" if self.generation else layer
        return Table(f"{self.prefix}{layer}", table, f"{self.root}/{layer}")
