"""Schema enforcement and schema evolution for table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from tarnhouse.tables.errors import SchemaMismatchError

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema string."""
    target_schema = StructType.fromDDL(schema)
    return df.select(*target_schema.names).to(target_schema)


def schema_after_write(
    table_schema: StructType, batch_schema: StructType, evolve: bool
) -> StructType:
    """Merge the batch schema into the table schema by column name and return the result.

    A batch may omit or reorder columns. Adding columns, including nested struct fields, requires
    ``evolve``. A batch can never change an existing column's type.
    """
    errors = []

    def merge_types(target: DataType, source: DataType, path: str) -> DataType:
        match target, source:
            case StructType(), StructType():
                fields = {field.name.lower(): field for field in target}
                for field in source:
                    field_path = f"{path}.{field.name}" if path else field.name
                    if field.name.lower() not in fields and not evolve:
                        errors.append(f"{field_path} is not in the table")
                    target_field = fields.get(field.name.lower(), field)
                    merged_type = merge_types(
                        target_field.dataType, field.dataType, field_path
                    )
                    fields[field.name.lower()] = StructField(
                        target_field.name, merged_type
                    )
                return StructType(list(fields.values()))
            case ArrayType(), ArrayType():
                return ArrayType(
                    merge_types(target.elementType, source.elementType, f"{path}[]")
                )
            case MapType(), MapType() if target.keyType == source.keyType:
                return MapType(
                    target.keyType,
                    merge_types(target.valueType, source.valueType, f"{path}[]"),
                )
        if not _is_lossless_cast(source, target):
            errors.append(
                f"{path} is {source.simpleString()}, not {target.simpleString()}"
            )
        return target

    merged_schema = merge_types(table_schema, batch_schema, "")
    if errors:
        raise SchemaMismatchError(
            "The batch does not fit: " + "; ".join(sorted(errors))
        )
    return merged_schema


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    if source in _INTEGERS_BY_WIDTH and target in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source) <= _INTEGERS_BY_WIDTH.index(target)
    return source in (target, NullType())
