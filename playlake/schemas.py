"""Additive schema evolution, including nested fields. As in Spark, field names are case-insensitive."""

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def merge_schemas(
    existing: DataType, incoming: DataType, *, retype: bool = False
) -> DataType:
    """Return `existing` with the new fields of `incoming` appended.

    All fields are nullable, since older rows have no value for new ones. On a type conflict, the existing type
    is kept unless `retype` is set.
    """
    match existing, incoming:
        case StructType(), StructType():
            incoming_fields = {field.name.lower(): field for field in incoming}
            existing_pairs = [
                (field, incoming_fields.pop(field.name.lower(), field))
                for field in existing
            ]
            pairs = [
                *existing_pairs,
                *((field, field) for field in incoming_fields.values()),
            ]
            return StructType(
                [
                    StructField(
                        a.name, merge_schemas(a.dataType, b.dataType, retype=retype)
                    )
                    for a, b in pairs
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_schemas(existing.elementType, incoming.elementType, retype=retype)
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                merge_schemas(existing.valueType, incoming.valueType, retype=retype),
            )
        case _:
            return incoming if retype else existing


def require_matching_types(
    existing: StructType, incoming: StructType, table_name: str
) -> None:
    """Raise TypeError on a type conflict, which would prevent reading new and existing files together."""
    for expected, actual in zip(
        merge_schemas(existing, incoming),
        merge_schemas(existing, incoming, retype=True),
    ):
        if expected != actual:
            types = expected.dataType.simpleString(), actual.dataType.simpleString()
            raise TypeError(
                f"column {expected.name!r} of {table_name} is {types[0]}, but the new rows have {types[1]}"
            )
