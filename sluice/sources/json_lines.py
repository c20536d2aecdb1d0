"""Parse JSON lines against a declared nested schema, without failing on or dropping bad records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from sluice.functions.delimited import is_blank
from sluice.functions.json_text import (
    has_misfit,
    blank_string_values,
    parse_json_value,
    collect_rescued_fields,
)
from sluice.functions.names import named
from sluice.sources.records import (
    CORRUPT,
    RESCUED_COLUMN,
    TypeMismatchPolicy,
    to_storage_schema,
)
from sluice.sources.rows import as_schema

_END_MARKER_FIELD = "_sluice_end_of_line"
_END_MARKER = f'{{"{_END_MARKER_FIELD}":true}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Matches the start of a string field that ``from_json`` may have reserialized, reformatting its numbers.
_MAYBE_RESERIALIZED_PATTERN = r'\n(?:[\[{"]|-?\d+\.\d|0\n)'


def parse_json_lines(
    lines: DataFrame,
    schema: StructType | str,
    column: str = "value",
    misfits: TypeMismatchPolicy = TypeMismatchPolicy.NULL,
) -> DataFrame:
    """Replace a column of JSON lines with the fields of ``schema``, in batch or streaming mode.

    Blank lines are dropped. A line that is not exactly one JSON object yields null fields, with its
    raw text in ``_corrupt_record``. A type-mismatched value becomes null without affecting the rest
    of its record. Rescuing it preserves the entire top-level field that contains it.

    Lines that conform to the schema are parsed once. Only the rest fall back to per-value parsing.
    """
    schema, line = as_schema(schema), named(column)
    passthrough_columns = [named(name) for name in lines.columns if name != column]
    conforming_record = F.col("_clean")
    fallback_json = F.col("_text")
    parsed_df = (
        lines.filter(~is_blank(line))
        .withColumn("_clean", _parse_conforming_record(line, schema))
        .withColumn(
            "_text", F.when(conforming_record.isNull(), json_object_or_null(line))
        )
        .withColumn("_shape", blank_string_values("_text"))
    )
    record = F.coalesce(
        conforming_record, parse_json_value("_text", "_shape", schema)
    ).cast(to_storage_schema(schema))
    is_corrupt = conforming_record.isNull() & fallback_json.isNull()
    rescued_columns = []
    if misfits is TypeMismatchPolicy.CORRUPT:
        is_corrupt |= has_misfit("_text", "_shape", schema)
    if misfits is TypeMismatchPolicy.RESCUE:
        parsed_df = parsed_df.withColumn(
            "_whole",
            F.when(conforming_record.isNotNull(), line).otherwise(fallback_json),
        )
        rescued_columns = [
            collect_rescued_fields(
                "_whole", schema, may_misfit="_text IS NOT NULL"
            ).alias(RESCUED_COLUMN)
        ]
    output_struct = F.struct(
        record.alias("_record"),
        F.when(is_corrupt, line).alias(CORRUPT),
        *rescued_columns,
    )
    # inline blocks predicate pushdown, which would re-parse the JSON for each downstream filter.
    records_df = parsed_df.select(
        *passthrough_columns, F.inline(F.array(output_struct))
    )
    return records_df.select(
        *passthrough_columns,
        "_record.*",
        CORRUPT,
        *([RESCUED_COLUMN] if rescued_columns else []),
    )


def json_object_or_null(line: Column) -> Column:
    """Return the line without leading whitespace if it is exactly one JSON object, otherwise null."""
    is_single_value = _parse_single_value(
        line, StringType(), lambda last: last == _END_MARKER
    ).isNotNull()
    return F.when(
        line.rlike(r"\A\s*\{") & is_single_value, F.ltrim(line, F.lit(" \t\r\n"))
    )


def _parse_conforming_record(line: Column, schema: StructType) -> Column:
    """Parse the line as a struct if it is one JSON object that matches ``schema`` as is, otherwise null."""
    if not schema.fields:
        return F.lit(None).cast(schema)
    schema_with_marker = StructType(
        [*schema, StructField(_END_MARKER_FIELD, BooleanType())]
    )

    def reject_reserialized(record: Column) -> Column:
        strings = _extract_strings(
            record.cast(to_storage_schema(schema_with_marker)),
            to_storage_schema(schema),
        )
        joined_strings = F.concat_ws("\n", F.lit(""), *strings, F.lit(""))
        return F.when(
            ~joined_strings.rlike(_MAYBE_RESERIALIZED_PATTERN),
            record.dropFields(_END_MARKER_FIELD),
        )

    return _parse_single_value(
        line,
        schema_with_marker,
        lambda last: last[_END_MARKER_FIELD],
        reject_reserialized,
    )


def _extract_strings(value: Column, data_type: DataType) -> list[Column]:
    """Recursively extract a value's strings, as string columns or arrays of newline-joined strings."""
    if isinstance(data_type, StructType):
        return [
            column
            for field in data_type
            for column in _extract_strings(value[field.name], field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        return [
            F.transform(
                value,
                lambda x: F.concat_ws(
                    "\n", *_extract_strings(x, data_type.elementType)
                ),
            )
        ]
    return [value] if isinstance(data_type, StringType) else []


def _parse_single_value(
    line: Column,
    value_type: DataType,
    is_marker: Callable[[Column], Column],
    postprocess: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse the line as the first element of a two-element array terminated by an end marker.

    ``from_json`` stops after one value and ignores trailing content. Inside an array, trailing
    content either causes a syntax error or displaces the marker.
    """
    envelope_schema = (
        StructType().add("values", ArrayType(value_type)).add("error", StringType())
    )
    envelope_json = F.concat(F.lit('{"values":['), line, F.lit(f",{_END_MARKER}]}}"))

    def validate_and_unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        is_valid = (
            parsed["error"].isNull()
            & (F.size(values) == 2)
            & is_marker(F.get(values, 1))
        )
        return F.when(is_valid, postprocess(F.get(values, 0)))

    return F.transform(
        F.array(F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)),
        validate_and_unwrap,
    )[0]
