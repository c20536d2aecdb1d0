"""Schema enforcement and evolution for table writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

# Lossless widening chains: each type can represent every value of the preceding types.
_WIDENINGS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


class SchemaMismatch(ValueError):
    """Raised when a write is rejected because ``column`` is incompatible with the table schema."""

    def __init__(self, column: str, reason: str):
        super().__init__(f"Column {column!r} {reason}")
        self.column = column


def resolve_write_schema(
    table_schema: StructType, write_schema: StructType, add_columns: bool
) -> StructType:
    """Merge ``write_schema`` into ``table_schema``, raising ``SchemaMismatch`` if incompatible.

    Columns are matched by name at every nesting level, and may be omitted or use a narrower numeric
    type. New columns are appended if ``add_columns`` is true. Existing column types never change.
    """

    def merge_types(target: DataType, source: DataType, path: str) -> DataType:
        if isinstance(target, StructType) and isinstance(source, StructType):
            fields = {field.name.lower(): field for field in target}
            for field in source.toNullable():
                key = field.name.lower()
                column = f"{path}.{field.name}".removeprefix(".")
                if existing_field := fields.get(key):
                    data_type = merge_types(
                        existing_field.dataType, field.dataType, column
                    )
                    fields[key] = StructField(
                        existing_field.name, data_type, True, existing_field.metadata
                    )
                elif add_columns:
                    fields[key] = field
                else:
                    raise SchemaMismatch(column, "is not in the table")
            return StructType(list(fields.values()))
        if isinstance(target, ArrayType) and isinstance(source, ArrayType):
            return ArrayType(
                merge_types(target.elementType, source.elementType, f"{path}[]")
            )
        if isinstance(target, MapType) and isinstance(source, MapType):
            key_type = merge_types(target.keyType, source.keyType, path)
            return MapType(
                key_type, merge_types(target.valueType, source.valueType, f"{path}[]")
            )
        can_widen = any(
            target in chain and source in chain[: chain.index(target)]
            for chain in _WIDENINGS
        )
        if target == source or can_widen or isinstance(source, NullType):
            return target
        raise SchemaMismatch(
            path,
            f"is {source.simpleString()}, but is stored as {target.simpleString()}",
        )

    return merge_types(table_schema, write_schema, "")
