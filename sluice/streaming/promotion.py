"""Promote rescued CSV values to top-level columns without rereading the source files."""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from sluice.functions.delimited import parse_field
from sluice.functions.names import named
from sluice.sources.inference import (
    NUMBER_TYPES,
    add_missing_fields,
    apply_schema_hints,
)
from sluice.sources.records import RESCUED_COLUMN, to_storage_schema
from sluice.sources.rows import as_schema
from sluice.streaming.drift import SchemaRules
from sluice.tables.conform import SchemaMismatch
from sluice.tables.table import FILES_PER_WAVE, Table


def promote_rescued(
    table: Table, rules: SchemaRules, columns: StructType | str
) -> None:
    """Add or widen ``columns`` in an ingest's table and saved schema, and backfill them from rescued data.

    The result matches a full reload with the new schema: values that cannot be parsed stay rescued.
    Only files with values to promote are rewritten, unless a stored type changes. The data and table
    schema change in a single commit, so an interrupted promotion is safe to rerun.
    """
    columns, store = as_schema(columns), rules.open(table.spark)
    old_schema = store.schema()
    for field in columns:
        if field.name in old_schema.names:
            _reject_type_narrowing(old_schema[field.name], field.dataType)
    new_schema = add_missing_fields(apply_schema_hints(old_schema, columns), columns)
    storage_names = dict(zip(new_schema.names, to_storage_schema(new_schema).names))

    table.recover()
    stored_types = {field.name: field.dataType for field in table.schema}
    parsed_values = {
        f.name: parse_field(F.try_element_at("_texts", F.lit(f.name)), f.dataType)
        for f in columns
    }
    promoted_keys = F.array_compact(
        F.array(
            *(F.when(value.isNotNull(), name) for name, value in parsed_values.items())
        )
    )

    def backfill_column(field: StructField) -> Column:
        name = storage_names[field.name]
        existing_value = named(name) if name in stored_types else F.lit(None)
        return F.coalesce(
            existing_value.cast(field.dataType), parsed_values[field.name]
        )

    def read_and_promote(files: list[str]) -> DataFrame:
        remaining_rescued = F.map_filter(
            "_texts", lambda name, _: ~F.array_contains(promoted_keys, name)
        )
        updates = {
            storage_names[field.name]: backfill_column(field) for field in columns
        }
        updates[RESCUED_COLUMN] = F.when(
            F.size(remaining_rescued) > 0, F.to_json(remaining_rescued)
        )
        return _with_rescued_map(table.read(files)).withColumns(updates).drop("_texts")

    has_type_change = any(
        stored_types.get(storage_names[f.name], f.dataType) != f.dataType
        for f in columns
    )
    affected_df = (
        None
        if has_type_change
        else _with_rescued_map(table.read(with_url=True)).filter(
            F.size(promoted_keys) > 0
        )
    )
    file_names = table.each_file_name(affected_df)
    staged = None
    output_schema = read_and_promote([]).schema.toNullable()
    while files := list(islice(file_names, FILES_PER_WAVE)):
        staged = table.stage(read_and_promote(files), replaces=files, into=staged)
    if output_schema != table.schema:
        staged = staged or table.stage(read_and_promote([]))
        table.stage_schema(staged, output_schema)
    if staged is not None:
        table.commit(staged)
    if new_schema != old_schema:
        store.save(new_schema)


def _with_rescued_map(df: DataFrame) -> DataFrame:
    return df.withColumn("_texts", F.from_json(RESCUED_COLUMN, "map<string,string>"))


def _reject_type_narrowing(saved_field: StructField, target_type: DataType) -> None:
    narrower_types = (
        NUMBER_TYPES[: NUMBER_TYPES.index(target_type)]
        if target_type in NUMBER_TYPES
        else ()
    )
    if saved_field.dataType not in (target_type, *narrower_types):
        old_type = saved_field.dataType.simpleString()
        new_type = target_type.simpleString()
        raise SchemaMismatch(
            saved_field.name,
            f"is saved as {old_type}, which does not widen to {new_type}",
        )
