"""Helpers for identifiers and paths from schemas or configuration, which may contain special characters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a top-level column by name, without treating dots as struct field access."""
    return col(quoted(name))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a helper column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
