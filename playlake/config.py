"""Job configuration loaded from a TOML file. See `examples/lake.toml` for all sections.

Omitted sections fall back to the built-in defaults for the music streaming star schema.
"""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playlake.lakehouse import Lakehouse
from playlake.operators.scd import ChangeSpec
from playlake.operators.spec_join import JoinEntry
from playlake.plans.daily import DAILY_SPECS
from playlake.plans.gold import FLOWS, Flow
from playlake.plans.ingest import IngestSpec
from playlake.plans.silver import VERSION_RECIPES, Recipe
from playlake.sources.base import DataFrameSource, Source
from playlake.sources.jdbc import JdbcSource
from playlake.tables import read_table


@dataclass(frozen=True)
class Config:
    """Pipeline configuration: layer locations, the data source and per-table settings for each layer."""

    lake: Lakehouse
    source: Mapping[str, Any] = field(default_factory=dict, repr=False)
    ingest: Sequence[IngestSpec] = DAILY_SPECS
    recipes: Mapping[str, Recipe] = field(default_factory=lambda: VERSION_RECIPES)
    silver_format: str | None = None
    screened: Sequence[str] = ()
    flows: Sequence[Flow] = FLOWS
    stars: Mapping[str, Sequence[JoinEntry]] = field(default_factory=dict)

    def open_source(self, spark: SparkSession) -> Source:
        """Open a folder of `<table>.parquet`, or a JDBC source with secrets read from environment variables."""
        settings = dict(self.source)
        if "folder" in settings:
            return DataFrameSource(
                lambda _, table: read_table(spark, settings["folder"], table)
            )
        if "url" not in settings:
            raise ValueError("the section 'source' needs a 'folder' or a 'url'")
        secrets = {
            option: os.environ[env_var]
            for option, env_var in settings.pop("options_from_environment", {}).items()
        }
        return JdbcSource(
            spark, options={**settings.pop("options", {}), **secrets}, **settings
        )


def read_config(path: str) -> Config:
    """Read a configuration file. Unknown sections or fields raise an error instead of silently using defaults."""
    parsers = {
        "lake": lambda section: Lakehouse(**section),
        "source": dict,
        "ingest": lambda entries: [IngestSpec(**entry) for entry in entries],
        "recipes": lambda sections: {
            table: _build_recipe(**section) for table, section in sections.items()
        },
        "silver_format": str,
        "screened": list,
        "flows": lambda entries: [_build_flow(**entry) for entry in entries],
        "stars": lambda stars: {
            name: [JoinEntry(**entry) for entry in entries]
            for name, entries in stars.items()
        },
    }
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown := sections.keys() - parsers.keys():
        raise ValueError(f"{path} has unknown sections: {sorted(unknown)}")
    try:
        return Config(
            **{name: parsers[name](section) for name, section in sections.items()}
        )
    except TypeError as error:
        raise ValueError(f"{path} has a missing or unknown field: {error}") from error


def _build_recipe(
    derive: Mapping[str, str] | None = None, keep_updates: bool = False, **fields: Any
) -> Recipe:
    recipe = Recipe(
        derive=partial(_with_expressions, derive) if derive else None, **fields
    )
    return recipe.keeping_updates() if keep_updates else recipe


def _with_expressions(expressions: Mapping[str, str], rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: expr(sql_expr) for name, sql_expr in expressions.items()}
    )


def _build_flow(
    keys: Sequence[str], sequence: str, tie_break: Sequence[str] = (), **fields: Any
) -> Flow:
    return Flow(versioning=ChangeSpec(keys, sequence, tie_break), **fields)
