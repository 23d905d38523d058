"""Column cleanup for batch and streaming DataFrames. Chain the steps with `DataFrame.transform`."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower
from pyspark.sql.types import StringType

from playlake.functions.names import column


def change_case(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    to_upper: bool = True,
    column_cases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert string columns to uppercase or lowercase in a single projection.

    All `columns` must exist; None selects every string column. A non-empty `column_cases` overrides `columns`
    and `to_upper`: it maps each column to "upper" for uppercase or any other value for lowercase. Entries for
    columns missing from `df` are ignored.
    """
    if column_cases:
        upper_by_col = {
            name: case.lower() == "upper" for name, case in column_cases.items()
        }
    elif columns is None:
        upper_by_col = {
            field.name: to_upper
            for field in df.schema
            if isinstance(field.dataType, StringType)
        }
    else:
        upper_by_col = dict.fromkeys(_resolve_column_names(df, columns), to_upper)
    case_fns = {
        name: F.upper if upper else lower for name, upper in upper_by_col.items()
    }
    return df.select(
        *(
            (
                case_fns[name](column(name)).alias(name)
                if name in case_fns
                else column(name)
            )
            for name in df.columns
        )
    )


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns by exact, case-sensitive name. Missing columns are ignored."""
    cols_to_drop = set(columns)
    return df.select(*(column(name) for name in df.columns if name not in cols_to_drop))


def _resolve_column_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve `names` to the column names in `df`, allowing case-insensitive matches as Spark does."""
    cols_by_lowercase = {name.lower(): name for name in df.columns}
    resolved = {
        name: name if name in df.columns else cols_by_lowercase.get(name.lower())
        for name in names
    }
    if missing := [name for name, match in resolved.items() if match is None]:
        raise ValueError(f"columns {missing} are not among {df.columns}")
    return list(resolved.values())
