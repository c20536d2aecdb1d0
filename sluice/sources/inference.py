"""Infer a schema from all records in a directory and persist it so inference runs only once."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sluice.functions.delimited import parse_field
from sluice.functions.json_text import has_misfit, blank_string_values
from sluice.functions.names import named
from sluice.session import scoped_settings
from sluice.sources.csv_lines import CsvFiles, csv_files
from sluice.sources.json_lines import json_object_or_null
from sluice.sources.landing import Landing, stable_splits
from sluice.sources.records import to_storage_schema
from sluice.sources.rows import as_schema
from sluice.sources.schema_store import SavedSchema, SchemaStore

# Ordered from narrowest to widest: each type can be widened to any later one.
NUMBER_TYPES = (IntegerType(), LongType(), DoubleType())
_CSV_TYPES = (*NUMBER_TYPES, DateType(), BooleanType(), StringType())

_EXACT_JSON_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


@dataclass(frozen=True)
class ColumnProfile:
    """A CSV column's file count, non-null value count and narrowest compatible type."""

    name: str
    n_files: int
    n_values: int
    data_type: DataType


def text_schema(names: list[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def profile_csv(files: CsvFiles) -> list[ColumnProfile]:
    """Profile each header column, in order of first arrival. Malformed records are not counted."""
    file_counts = Counter()
    for header in files.headers:
        file_counts.update(dict.fromkeys(header.names, header.n_files))
    if not file_counts:
        return []
    schema = text_schema(list(file_counts))
    raw_value = F.col("text")
    values_df = files.records(schema).select(
        F.posexplode(F.array(*map(named, to_storage_schema(schema).names))).alias(
            "place", "text"
        )
    )
    narrowest_type_index = F.coalesce(
        *(
            F.when(parse_field(raw_value, t).isNotNull(), type_index)
            for type_index, t in enumerate(_CSV_TYPES)
        )
    )
    type_counts_by_column = [Counter() for _ in file_counts]
    for column_index, type_index, count in (
        values_df.dropna().groupBy("place", narrowest_type_index).count().collect()
    ):
        type_counts_by_column[column_index][_CSV_TYPES[type_index]] = count
    return [
        ColumnProfile(
            name, file_counts[name], type_counts.total(), _common_type(set(type_counts))
        )
        for name, type_counts in zip(file_counts, type_counts_by_column)
    ]


def pin_csv_schema(
    spark: SparkSession,
    landing: Landing,
    schema_dir: str,
    separator: str = ",",
    infer_types: bool = True,
    hints: str | None = None,
    add_hinted: bool = False,
) -> SavedSchema:
    """Return the schema saved in ``schema_dir``, inferring it from all landed files on first use.

    With ``infer_types``, the ``profile`` note records each column's name, file count, value count
    and inferred type. Otherwise, columns without a schema hint are strings.
    With ``add_hinted``, hinted columns not yet present in any file are appended.
    """
    store = SchemaStore(spark, schema_dir)
    if saved := store.latest():
        return saved
    with stable_splits(spark), csv_files(
        landing.read(spark, "text"), separator
    ) as files:
        profile = profile_csv(files) if infer_types else []
    names = dict.fromkeys(name for header in files.headers for name in header.names)
    inferred_schema = StructType(
        [StructField(column.name, column.data_type) for column in profile]
    )
    schema = apply_schema_hints(
        apply_schema_hints(text_schema(list(names)), inferred_schema), hints
    )
    return store.save(
        (
            add_missing_fields(schema, as_schema(hints))
            if hints and add_hinted
            else schema
        ),
        profile=[
            [c.name, c.n_files, c.n_values, c.data_type.simpleString()] for c in profile
        ],
    )


def infer_json_schema(
    lines: DataFrame, column: str = "value", infer_types: bool = True
) -> StructType:
    """Infer a nested, case-sensitive schema from all lines that are exactly one JSON object.

    Integers become ``bigint``; other numbers, or a mix of both, become ``double``. A field with any
    other mix of types, or only nulls or empty objects, becomes a string, as does every scalar
    without ``infer_types``.
    """
    with scoped_settings(lines.sparkSession, _EXACT_JSON_SETTINGS):
        variant = F.try_parse_json(json_object_or_null(named(column)))
        (variant_schema,) = lines.agg(F.schema_of_variant_agg(variant)).first()
    if not variant_schema.startswith("OBJECT") or variant_schema == "OBJECT<>":
        return StructType()
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT(?=<)", lambda match: match[1] or "STRUCT", variant_schema
    )
    return _resolve_json_type(DataType.fromDDL(ddl), infer_types)


def widen_json_schema(
    schema: StructType, lines: DataFrame, hints: str | None = None
) -> StructType:
    """Evolve ``schema`` with new fields, at any depth, from the JSON lines in the ``value`` column."""
    inferred = apply_schema_hints(infer_json_schema(lines), hints)
    container_paths = {
        path
        for path, type_name in field_paths(schema)
        if type_name in ("struct", "array")
    }
    if any(
        type_name == "string" and path in container_paths
        for path, type_name in field_paths(inferred)
    ):
        # Mixed types are inferred as string, hiding nested fields, so re-infer from conforming records.
        objects_df = lines.select(
            F.explode(F.array(json_object_or_null(F.col("value")))).alias("value")
        )
        valid_df = objects_df.withColumn("shape", blank_string_values("value")).filter(
            ~has_misfit("value", "shape", schema)
        )
        return add_missing_fields(
            add_missing_fields(schema, inferred),
            apply_schema_hints(infer_json_schema(valid_df), hints),
        )
    return add_missing_fields(schema, inferred)


def json_member_names(lines: DataFrame, column: str = "value") -> list[str]:
    """Return the sorted, distinct top-level keys of all lines that are exactly one JSON object."""
    keys_df = lines.select(
        F.explode(F.json_object_keys(json_object_or_null(named(column))))
    ).distinct()
    return sorted(key for (key,) in keys_df.collect())


def add_missing_fields(existing: DataType, incoming: DataType) -> DataType:
    """Recursively merge new fields from ``incoming`` into ``existing``, preserving existing types."""
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(add_missing_fields(existing.elementType, incoming.elementType))
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        field_types = {field.name: field.dataType for field in existing}
        for field in incoming:
            field_types[field.name] = add_missing_fields(
                field_types.get(field.name, field.dataType), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    return existing


def apply_schema_hints(
    schema: StructType, hints: StructType | str | None
) -> StructType:
    """Override column types with ``hints``. Hints for columns not in ``schema`` are ignored."""
    type_overrides = (
        {field.name: field.dataType for field in as_schema(hints)} if hints else {}
    )
    return StructType(
        [StructField(f.name, type_overrides.get(f.name, f.dataType)) for f in schema]
    )


def field_paths(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, str]]:
    """Yield each nested field path, such as ``items[].price``, with its type name."""
    if isinstance(data_type, StructType):
        prefix = "" if path is None else f"{path}."
        children = [(prefix + field.name, field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        children = [(f"{path}[]", data_type.elementType)]
    else:
        children = []
    for child_path, child_type in children:
        yield child_path, child_type.simpleString().partition("<")[0]
        yield from field_paths(child_type, child_path)


def _common_type(data_types: set[DataType]) -> DataType:
    if data_types and data_types <= set(NUMBER_TYPES):
        return max(data_types, key=NUMBER_TYPES.index)
    return data_types.pop() if len(data_types) == 1 else StringType()


def _resolve_json_type(data_type: DataType, infer_types: bool) -> DataType:
    if isinstance(data_type, StructType) and data_type.fields:
        fields = [
            StructField(f.name, _resolve_json_type(f.dataType, infer_types))
            for f in data_type
        ]
        return StructType(fields)
    if isinstance(data_type, ArrayType):
        return ArrayType(_resolve_json_type(data_type.elementType, infer_types))
    if infer_types and isinstance(data_type, FractionalType):
        return DoubleType()
    preserve_type = infer_types and isinstance(data_type, LongType | BooleanType)
    return data_type if preserve_type else StringType()
