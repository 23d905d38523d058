"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, replace, trim, upper

UNKNOWN = "UNKNOWN"


def hyphens_to_spaces(text: Column | str) -> Column:
    """Replace each hyphen with a space. En and em dashes are left unchanged."""
    return replace(text, lit("-"), lit(" "))


def label(text: Column | str) -> Column:
    """Normalize a category label by trimming spaces and uppercasing. Empty results become null."""
    return nullif(upper(trim(text)), lit(""))


def label_or_unknown(text: Column | str) -> Column:
    """Like `label`, but return `UNKNOWN` instead of null."""
    return coalesce(label(text), lit(UNKNOWN))
