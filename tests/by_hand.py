"""Pure-Python reference implementations of the parsing rules, used to verify Spark's results."""

from __future__ import annotations

import json
import math
import re
from datetime import date

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructType,
)

_BIT_WIDTHS = {IntegerType(): 32, LongType(): 64}


def json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def cast_json_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StringType):
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if isinstance(value, str) else compact_json
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            f.name: cast_json_value(value.get(f.name), f.dataType) for f in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [cast_json_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, DoubleType) and type(value) in (int, float):
        return float(value)
    if isinstance(data_type, IntegralType) and type(value) is int:
        return value if _in_range(value, data_type) else None
    return None


def extract_rescued_fields(record: dict, schema: StructType) -> dict | None:
    def matches_type(value, data_type: DataType) -> bool:
        if value is None or cast_json_value(value, data_type) is None:
            return value is None
        if isinstance(data_type, StructType):
            return all(matches_type(value.get(f.name), f.dataType) for f in data_type)
        if isinstance(data_type, ArrayType):
            return all(
                matches_type(element, data_type.elementType) for element in value
            )
        return True

    rescued = {
        name: value
        for name, value in record.items()
        if value is not None
        and not (name in schema.names and matches_type(value, schema[name].dataType))
    }
    return rescued or None


def infer_json_path_types(values: list, path: str) -> dict[str, str]:
    """Infer the types of ``path`` and its nested paths from all values at that path."""
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "bigint",
        float: "double",
    }
    values = [value for value in values if value is not None]
    dtypes = {type_names.get(type(value), "string") for value in values}
    dtype = (
        "double"
        if dtypes == {"bigint", "double"}
        else dtypes.pop() if len(dtypes) == 1 else "string"
    )
    path_types = {path: dtype} if path else {}
    if dtype == "array":
        path_types |= infer_json_path_types(
            [element for value in values for element in value], f"{path}[]"
        )
    if dtype == "struct":
        for name in {name for value in values for name in value}:
            child_path = f"{path}.{name}" if path else name
            path_types |= infer_json_path_types(
                [value.get(name) for value in values], child_path
            )
    return path_types


def parse_csv_fields(line: str, separator: str = ",") -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == separator and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and char != '"':
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def cast_text_value(text: str | None, data_type: DataType):
    if text is None or isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType) and re.fullmatch("-?[0-9]+", text):
        return int(text) if _in_range(int(text), data_type) else None
    if isinstance(data_type, DoubleType) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    if isinstance(data_type, DateType) and re.fullmatch(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}", text
    ):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None
    return (
        {"true": True, "false": False}.get(text) if data_type == BooleanType() else None
    )


def is_quantile(
    value, sorted_values: list, probability: float, relative_error: float
) -> bool:
    """Return whether ``value`` is the ``probability`` quantile, within ``relative_error`` in rank."""
    min_rank = math.floor((probability - relative_error) * len(sorted_values))
    max_rank = math.ceil((probability + relative_error) * len(sorted_values))
    return value in sorted_values[max(min_rank, 1) - 1 : max_rank]


def _in_range(number: int, data_type: DataType) -> bool:
    return (
        -(2 ** (_BIT_WIDTHS[data_type] - 1))
        <= number
        < 2 ** (_BIT_WIDTHS[data_type] - 1)
    )
