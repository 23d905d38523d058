"""Conform rows to a stored schema after a column's type changes in the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    isnotnull,
    lit,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from playlake.functions.names import column

RESCUED_DATA_COLUMN = "_rescued_data"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to the types in `schema` and add `_rescued_data`.

    `df` must contain every column and nested field of `schema`. A value that cannot be cast losslessly becomes
    null and is preserved in `_rescued_data`, a JSON object mapping column names to original values. That column
    is null if nothing was rescued. Structs are cast field by field, and fields are rescued under their dotted path.
    """
    rescued_values: dict[str, Column] = {}

    def conform_column(
        value: Column, source_type: DataType, target_type: DataType, path: str
    ) -> Column:
        if source_type.simpleString() == target_type.simpleString():
            return value
        if isinstance(source_type, StructType) and isinstance(target_type, StructType):
            fields = (
                conform_column(
                    value[name],
                    source_type[name].dataType,
                    target_type[name].dataType,
                    f"{path}.{name}",
                ).alias(name)
                for name in target_type.names
            )
            return when(value.isNotNull(), struct(*fields))
        converted = _safe_cast(value, source_type, target_type)
        rescued_values[path] = when(converted.isNull(), value)
        return converted

    conformed_cols = [
        conform_column(
            column(f.name), df.schema[f.name].dataType, f.dataType, f.name
        ).alias(f.name)
        for f in schema
    ]
    return df.select(
        *conformed_cols, _as_json(rescued_values).alias(RESCUED_DATA_COLUMN)
    )


def _safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast `value` to `target_type`, returning null if the cast is invalid or lossy."""
    if isinstance(source_type, StringType) and isinstance(
        target_type, (NumericType, BooleanType, *_TEMPORAL_TYPES)
    ):
        return _parse_strict(trim(value), target_type)
    if isinstance(target_type, StringType) and isinstance(
        source_type, (NumericType, BooleanType, *_TEMPORAL_TYPES)
    ):
        return value.cast(target_type)
    if any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in (NumericType, _TEMPORAL_TYPES)
    ):
        converted = value.try_cast(target_type)
        return when(converted.try_cast(source_type) == value, converted)
    return lit(None).cast(target_type)


def _parse_strict(text: Column, target_type: DataType) -> Column:
    """Parse a string more strictly than a cast, which would round decimals and accept partial dates."""
    parsed = text.try_cast(target_type)
    match target_type:
        case IntegralType():
            return when(text.rlike(_INTEGER_PATTERN), parsed)
        case DecimalType(scale=scale):
            return when(
                text.rlike(rf"\A[+-]?[0-9]*(\.[0-9]{{0,{scale}}}0*)?\z"), parsed
            )
        case DateType():
            return when(text.rlike(_DATE_PATTERN), parsed)
        case _:
            return parsed


def _as_json(values: dict[str, Column]) -> Column:
    if not values:
        return lit(None).cast("string")
    record = struct(*(value.alias(name) for name, value in values.items()))
    options = {
        "ignoreNullFields": "true",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    any_non_null = array_contains(array(*map(isnotnull, values.values())), True)
    return when(any_non_null, to_json(record, options))
