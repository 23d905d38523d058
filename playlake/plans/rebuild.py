"""Rebuild the silver and gold layers from bronze.

Backfilled rows older than the silver watermark would be dropped as late data. A rebuild gets them into gold
by writing a new generation of tables, leaving the previous generation available to its readers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from playlake.concurrency import run_concurrently
from playlake.lakehouse import Lakehouse
from playlake.operators.scd import ChangeSpec
from playlake.plans.gold import FLOWS, Flow, refresh_gold
from playlake.plans.silver import VERSION_RECIPES, Recipe, bronze_reader, refine_table
from playlake.sinks.bronze import list_bronze_tables


def rebuild(
    spark: SparkSession,
    lake: Lakehouse,
    generation: str,
    recipes: Mapping[str, Recipe] = VERSION_RECIPES,
    flows: Sequence[Flow] = FLOWS,
) -> Lakehouse:
    """Rebuild silver and gold from all bronze data without dropping late rows.

    Returns the lakehouse for the new generation, which shares bronze with `lake` and can be used for
    subsequent daily runs. Calling this again with the same `generation` resumes an interrupted rebuild.
    """
    if generation == lake.generation:
        raise ValueError(f"generation {generation!r} is the one in use; name a new one")
    new_lake = replace(lake, generation=generation)
    rebuild_recipes = {
        name: replace(recipe, lateness=None) for name, recipe in recipes.items()
    }

    def rebuild_silver_table(name: str) -> None:
        refine_table(
            spark,
            new_lake,
            name,
            rebuild_recipes.get(name),
            bronze_reader(spark, lake, name).stored_schema(),
        )

    run_concurrently(spark, rebuild_silver_table, list_bronze_tables(spark, lake))
    refresh_gold(spark, new_lake, flows)
    return new_lake


def diff_rebuilt_table(
    old_df: DataFrame, new_df: DataFrame, change_spec: ChangeSpec
) -> DataFrame:
    """Label each row of a rebuilt SCD Type 1 table with an `outcome` of 'added', 'same' or 'replaced'."""
    version = struct(*change_spec.order)
    old_versions_df = old_df.select(*change_spec.keys, version.alias("old_record"))
    outcome = when(isnull("old_record"), "added").when(
        col("old_record") == version, "same"
    )
    joined_df = new_df.join(old_versions_df, list(change_spec.keys), "left")
    return joined_df.select(
        *new_df.columns, outcome.otherwise("replaced").alias("outcome")
    )
