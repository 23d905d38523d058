"""Metadata-driven joins for star and snowflake schemas."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlake.operators.copies import Counted
from playlake.operators.joins import lookup_join


@dataclass(frozen=True)
class JoinEntry:
    """One table in a join spec: its name, alias, selected columns and join condition.

    `cols` is a list of SQL expressions or a single comma-separated string. `condition` is any SQL condition
    over this entry and earlier ones; the first entry has none. A non-equi join forces Spark to broadcast the
    table regardless of size and compare every pair of rows, so it must be enabled with `compare_all_pairs`.

    If a joined table may contain many duplicate rows, set `count_by` to all of its columns that the query
    uses. Conditions are then evaluated once per distinct row instead of once per duplicate, with the same result.
    """

    table: str
    alias: str
    cols: Sequence[str] | str = ()
    condition: str | None = None
    count_by: Sequence[str] = ()
    compare_all_pairs: bool = False

    @property
    def select_list(self) -> str:
        return (
            self.cols if isinstance(self.cols, str) else ", ".join(self.cols)
        ).strip()


def join_by_spec(
    entries: Sequence[JoinEntry], resolve_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Left-join the remaining entries to the first and select their columns in order.

    `resolve_table` maps a table name to a DataFrame; pass `spark.table` to query the catalog.
    """
    _validate(entries)
    base, *dimensions = entries
    joined = resolve_table(base.table).alias(base.alias)
    counted_tables = []
    for entry in dimensions:
        dimension_df = resolve_table(entry.table)
        if entry.count_by:
            counted_tables.append(
                Counted.of(
                    dimension_df.select(*entry.count_by),
                    f"_copies_{len(counted_tables)}",
                )
            )
            dimension_df = counted_tables[-1].rows
        joined = lookup_join(
            joined, dimension_df.alias(entry.alias), expr(entry.condition)
        )
        if not (entry.compare_all_pairs or _has_join_keys(joined)):
            raise ValueError(
                f"the condition of {entry.alias!r} has no equality, so it needs compare_all_pairs"
            )
    for counted_table in counted_tables:
        joined = counted_table.restore(joined)
    # Spark parses the select list, so commas inside function calls and literals are safe.
    select_list = ", ".join(entry.select_list for entry in entries if entry.select_list)
    return joined.selectExpr(f"struct({select_list}) AS selected").select("selected.*")


def _has_join_keys(joined: DataFrame) -> bool:
    """Check for equi-join keys using Catalyst's extractor, which handles parentheses, functions and OR conditions."""
    extractor = getattr(
        joined.sparkSession._jvm,
        "org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys",
    )
    return extractor.unapply(joined._jdf.queryExecution().analyzed()).isDefined()


def _validate(entries: Sequence[JoinEntry]) -> None:
    if not any(entry.select_list for entry in entries):
        raise ValueError("the entries select no column")
    aliases = [entry.alias.lower() for entry in entries]
    if len(set(aliases)) < len(aliases):
        raise ValueError(f"aliases must differ: {aliases}")
    if aliases_without_condition := [
        entry.alias for entry in entries[1:] if not entry.condition
    ]:
        raise ValueError(f"entries {aliases_without_condition} need a join condition")
