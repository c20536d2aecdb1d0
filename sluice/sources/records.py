"""Metadata columns and field-to-column name mapping shared by the CSV and JSON parsers."""

from __future__ import annotations

from enum import Enum

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from sluice.functions.names import make_unique_column_names
from sluice.sources.landing import ARRIVAL_COLUMN

CORRUPT = "_corrupt_record"
RESCUED_COLUMN = "_rescued_data"

# The columns that ingestion adds to every record.
_RESERVED_COLUMNS = (
    ARRIVAL_COLUMN,
    CORRUPT,
    RESCUED_COLUMN,
    "file_name",
    "is_corrupt",
    "ingestion_time",
    "ingestion_date",
)


class TypeMismatchPolicy(Enum):
    """How to handle a value that does not match its declared type, besides setting it to null."""

    NULL = "nothing else"
    CORRUPT = "the record counts as corrupt"
    RESCUE = "the value is kept in _rescued_data, as are those of unknown columns"


def to_storage_schema(schema: StructType) -> StructType:
    """Return ``schema`` with a suffix on field names that are reserved or differ only by case."""

    def rename_fields(data_type: DataType, reserved: tuple[str, ...] = ()) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(rename_fields(data_type.elementType))
        if isinstance(data_type, StructType):
            names = make_unique_column_names(data_type.names, reserved)
            return StructType(
                [
                    StructField(n, rename_fields(f.dataType))
                    for n, f in zip(names, data_type)
                ]
            )
        return data_type

    return rename_fields(schema, _RESERVED_COLUMNS)
