"""Per-value JSON parsing, so that a type mismatch in one field does not affect the others.

``from_json`` can return object fields or array elements as strings, but then ``12`` and ``"12"``
are indistinguishable. These functions therefore traverse a document together with its *shape*: the
same JSON with every string value replaced by an empty string. Non-string values are unchanged in
the shape, so it identifies each value's JSON type.

``from_json`` also converts numbers through a double, which would turn ``1.10`` into ``1.1``. To
preserve the original text, numbers are encoded as marker-prefixed strings during parsing.

The expressions grow with the schema, so they are built as SQL strings and sent to Spark in a single
call. Arguments are also SQL expressions, usually column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from sluice.functions.names import literal, quoted

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*:)|("){_STRING_BODY}(")'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)({_NUMBER})'
_NUMBER_MARKER = "\ufdd0number\ufdd0"


def blank_string_values(text: str) -> Column:
    """Replace the string values in well-formed JSON with empty strings, preserving keys."""
    return F.expr(_shape(text))


def parse_json_value(text: str, shape: str, data_type: DataType) -> Column:
    """Parse a JSON value as ``data_type``, with null wherever there is a type mismatch.

    A string field accepts any other value as its JSON text, preserving number formatting. Numeric
    types reject quoted numbers, and integral types reject fractions and exponents.
    """
    return F.expr(_cast_sql(_mark_numbers(text), shape, data_type))


def has_misfit(text: str, shape: str, data_type: DataType) -> Column:
    """Return whether a JSON value, or any declared value nested in it, has a type mismatch."""
    return F.expr(_type_mismatch_sql(_mark_numbers(text), shape, data_type))


def get_string_field(text: str, name: str) -> Column:
    """Return the object field with exactly this name if it is a JSON string, otherwise null."""
    schema = StructType().add(name, StringType())
    return F.expr(
        f"if({_extract_fields(_shape(text), schema)}.m0 = '', {_extract_fields(text, schema)}.m0, NULL)"
    )


def collect_rescued_fields(
    text: str, schema: StructType, may_misfit: str = "true"
) -> Column:
    """Collect non-null fields that are not in ``schema`` or have the wrong type into a JSON object.

    Returns null if there are none. For duplicate keys, the last occurrence is used. Declared fields
    are type-checked only in rows where ``may_misfit`` is true.
    """
    mismatch_cases = " ".join(
        f"WHEN m.name = {literal(field.name)} "
        f"THEN {may_misfit} AND {_type_mismatch_sql('m.text', 'm.shape', field.dataType)}"
        for field in schema
    )
    should_rescue = (
        f"CASE WHEN m.text IS NULL THEN false {mismatch_cases} ELSE true END"
    )
    is_last_occurrence = (
        "array_position(reverse(map_keys(texts)), m.name) = size(texts) - place"
    )
    entries = (
        "CAST(arrays_zip(map_keys(texts), map_values(texts), map_values(shapes)) "
        "AS array<struct<name: string, text: string, shape: string>>)"
    )
    rescued_entries = (
        f"filter({entries}, (m, place) -> {should_rescue} AND {is_last_occurrence})"
    )
    value = (
        f"if(m.shape = '', {_to_json_string('m.text')}, {_unmark_numbers('m.text')})"
    )
    pair = f"{_to_json_string('m.name')} || ':' || {value}"
    json_object = (
        f"'{{' || array_join(transform({rescued_entries}, m -> {pair}), ',') || '}}'"
    )
    maps = (
        f"from_json({json}, 'map<string,string>')"
        for json in (_mark_numbers(text), _shape(text))
    )
    rescued = f"get(array_remove({_evaluate_once(*maps, f'(texts, shapes) -> {json_object}')}, '{{}}'), 0)"
    # Fast path: listing the keys is far cheaper than the expression above and rules out most records.
    undeclared_keys = f"array_except(json_object_keys({text}), array({', '.join(map(literal, schema.names))}))"
    return F.expr(f"if({may_misfit} OR size({undeclared_keys}) > 0, {rescued}, NULL)")


def _shape(text: str) -> str:
    return f"regexp_replace({text}, {literal(_NAME_OR_STRING)}, '$1$2$3')"


def _mark_numbers(text: str) -> str:
    """Build SQL that encodes each number in well-formed JSON as a marker-prefixed string."""
    replacement = f'$1"{_NUMBER_MARKER}$2"'
    return f"regexp_replace({text}, {literal(_UP_TO_NUMBER)}, {literal(replacement)})"


def _unmark_numbers(text: str) -> str:
    """Build SQL that restores marked numbers, standalone or within JSON, to their original text."""
    pattern = f'"?{_NUMBER_MARKER}([^"]*)"?'
    return f"regexp_replace({text}, {literal(pattern)}, '$1')"


def _cast_sql(text: str, shape: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _unmark_numbers(text)
    if isinstance(data_type, ArrayType):
        return _transform_elements(
            text, shape, _cast_sql("t", "s", data_type.elementType)
        )
    if isinstance(data_type, StructType) and data_type.fields:
        fields = ", ".join(
            f"{literal(field.name)}, {_cast_sql(f't.m{i}', f's.m{i}', field.dataType)}"
            for i, field in enumerate(data_type)
        )
        value = _bind_fields(text, shape, data_type, f"named_struct({fields})")
    elif isinstance(data_type, StructType):
        value = "named_struct()"
    else:
        value = f"try_cast({_unmark_numbers(text)} AS {data_type.simpleString()})"
    return f"if({_matches_json_type(shape, data_type)}, {value}, NULL)"


def _type_mismatch_sql(text: str, shape: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "false"
    if isinstance(data_type, ArrayType):
        checks = _transform_elements(
            text, shape, _type_mismatch_sql("t", "s", data_type.elementType)
        )
        content_mismatch = f"array_contains({checks}, true)"
    elif isinstance(data_type, StructType):
        checks = [
            _type_mismatch_sql(f"t.m{i}", f"s.m{i}", f.dataType)
            for i, f in enumerate(data_type)
        ]
        condition = " OR ".join(
            condition for condition in checks if condition != "false"
        )
        content_mismatch = (
            _bind_fields(text, shape, data_type, condition) if condition else "false"
        )
    else:
        content_mismatch = f"{_cast_sql(text, shape, data_type)} IS NULL"
    return f"({shape} IS NOT NULL AND (NOT {_matches_json_type(shape, data_type)} OR {content_mismatch}))"


def _matches_json_type(shape: str, data_type: DataType) -> str:
    """Build SQL that checks whether a value's JSON type is compatible with ``data_type``."""
    patterns = {
        StructType: "^[{]",
        ArrayType: r"^\[",
        BooleanType: "^(true|false)$",
        IntegralType: r"^-?\d+$",
        FractionalType: r"^-?\d",
        DateType | TimestampType: "^$",
    }
    for spark_type, pattern in patterns.items():
        if isinstance(data_type, spark_type):
            return f"rlike({shape}, {literal(pattern)})"
    raise TypeError(f"JSON has no {data_type.simpleString()}; declare it as a string")


def _transform_elements(text: str, shape: str, body: str) -> str:
    """Build SQL that evaluates ``body`` per array element, with its text as ``t`` and shape as ``s``."""
    texts, shapes = (f"from_json({json}, 'array<string>')" for json in (text, shape))
    return f"zip_with({texts}, {shapes}, (t, s) -> {body})"


def _bind_fields(text: str, shape: str, schema: StructType, body: str) -> str:
    """Build SQL that evaluates ``body`` with an object's field texts as ``t`` and shapes as ``s``."""
    return (
        _evaluate_once(
            _extract_fields(text, schema),
            _extract_fields(shape, schema),
            f"(t, s) -> {body}",
        )
        + "[0]"
    )


def _extract_fields(json: str, schema: StructType) -> str:
    """Build SQL that extracts the declared fields as strings.

    Fields are aliased by position to support names that differ only in case.
    """
    declared_ddl = ", ".join(f"{quoted(name)}: string" for name in schema.names)
    positional_ddl = ", ".join(f"m{i}: string" for i in range(len(schema)))
    return f"CAST(from_json({json}, {literal(f'struct<{declared_ddl}>')}) AS struct<{positional_ddl}>)"


def _evaluate_once(first: str, second: str, lambda_sql: str) -> str:
    """Build SQL for a one-element array of the lambda's result, evaluating each argument only once."""
    return f"zip_with(array({first}), array({second}), {lambda_sql})"


def _to_json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
