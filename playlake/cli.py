"""The command line: one command per job, for a scheduler or an operator to call."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from playlake.config import Config, read_config
from playlake.lakehouse import LAKE_SETTINGS
from playlake.operators.spec_join import join_by_spec
from playlake.plans.attach import register_lake_tables
from playlake.plans.daily import run_daily
from playlake.plans.gold import refresh_gold
from playlake.plans.ingest import FULL_HISTORY, ingest_tables
from playlake.plans.maintenance import maintain
from playlake.plans.rebuild import rebuild
from playlake.plans.screening import (
    acknowledge_delivery_alerts,
    check_delivery_anomalies,
)
from playlake.plans.silver import refine_tables
from playlake.session import build_session
from playlake.sinks.catalog import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, so the process ends with an error status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if arguments.get("config"):
        arguments["config"] = read_config(arguments["config"])
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    command(build_session(arguments.pop("master")), **arguments)


def _daily(spark: SparkSession, config: Config) -> None:
    """Move what is new from the source through bronze and silver into gold."""
    source = config.open_source(spark)
    register_lake_tables(spark, config.lake)
    run_daily(
        spark,
        source,
        config.lake,
        config.ingest,
        config.recipes,
        config.flows,
        config.screened,
        config.silver_format,
    )


def _bronze(
    spark: SparkSession, config: Config, table: list[str] | None, from_date: str | None
) -> None:
    """Land the source's new rows in bronze, or backfill from a date."""
    specs = {
        spec.table: replace(spec, from_date=from_date or spec.from_date)
        for spec in config.ingest
    }
    if unknown := set(table or ()) - specs.keys():
        raise ValueError(
            f"{sorted(unknown)} are not among the ingested tables {list(specs)}"
        )
    ingest_tables(
        spark,
        config.open_source(spark),
        config.lake,
        [specs[name] for name in table or specs],
    )


def _silver(spark: SparkSession, config: Config) -> None:
    """Refine the new bronze files into silver."""
    refine_tables(spark, config.lake, config.recipes, config.silver_format)


def _gold(spark: SparkSession, config: Config) -> None:
    """Apply the new silver rows to gold."""
    register_lake_tables(spark, config.lake)
    check_delivery_anomalies(spark, config.lake, config.screened)
    refresh_gold(spark, config.lake, config.flows)


def _accept(spark: SparkSession, config: Config, table: str) -> None:
    """Let a table's unusual deliveries through to gold in the next run."""
    if table not in config.screened:
        raise ValueError(
            f"{table!r} is not among the screened tables {config.screened}"
        )
    acknowledge_delivery_alerts(spark, config.lake, table)


def _rebuild(spark: SparkSession, config: Config, generation: str) -> None:
    """Build a new generation of silver and gold from all of bronze."""
    rebuild(spark, config.lake, generation, config.recipes, config.flows)


def _star(spark: SparkSession, config: Config, name: str) -> None:
    """Publish a configured star query as the gold table of that name."""
    register_lake_tables(spark, config.lake)
    publish(
        join_by_spec(config.stars[name], spark.table), config.lake.gold(name)
    ).show()


def _maintain(spark: SparkSession, config: Config, table: list[str]) -> None:
    """Compact gold tables, and list the replaced folders that are left to expire."""
    for name in table or dict.fromkeys(flow.target for flow in config.flows):
        for folder in maintain(spark, config.lake, name).left_to_expire:
            print(folder)


def _query(
    spark: SparkSession,
    function: str,
    data_dir: str,
    output: str | None,
    config: Config | None,
) -> None:
    """Run a query over a folder of source tables, or over a layer of the configured lake."""
    if config:
        for name, value in asdict(config.lake).items():
            spark.conf.set(LAKE_SETTINGS + name, value)
        register_lake_tables(spark, config.lake)
    result = pkgutil.resolve_name(f"playlake.{function}")(spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlake", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; by default the one given to spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, configured: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        if configured:
            added.add_argument("config", help="a TOML file")
        return added

    add(_daily)
    bronze = add(_bronze)
    bronze.add_argument(
        "--table", action="append", help="only this table; may be repeated"
    )
    bronze.add_argument(
        "--from-date",
        help=f"a UTC time, or '{FULL_HISTORY}', in place of the stored mark",
    )
    add(_silver)
    add(_gold)
    add(_accept).add_argument("table")
    add(_rebuild).add_argument(
        "generation", help="a name for the new layers, such as v2"
    )
    add(_star).add_argument("name")
    add(_maintain).add_argument(
        "table", nargs="*", help="by default the targets of all flows"
    )
    query = add(_query, configured=False)
    query.add_argument("function", help="such as marts.listening.weekly_track_chart")
    query.add_argument(
        "data_dir",
        help="the folder that holds <table>.parquet, or a database as in catalog:gold",
    )
    query.add_argument(
        "--config",
        help="a TOML file, whose lake the query may read by name and publishes to",
    )
    query.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    return parser
