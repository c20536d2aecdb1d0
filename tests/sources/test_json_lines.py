import json
import random

import pytest
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

from sluice.sources.datasets import ORDER_SCHEMA
from sluice.sources.json_lines import parse_json_lines
from sluice.sources.records import CORRUPT, RESCUED_COLUMN, TypeMismatchPolicy
from sluice.sources.rows import as_schema, from_rows
from tests.by_hand import json_object, extract_rescued_fields, cast_json_value
from tests.support import get_physical_plan

# Synthetic test data, including deliberately malformed JSON and type mismatches.
EDGE_CASE_LINES = [
    '{"order_id": "cut off", "items": [{"item_id": "a"',
    '{"order_id": "a"} trailing text',
    '{"order_id": "a"}{"order_id": "b"}',
    '{"order_id": "a"},{"order_id": "b"}',
    '{"item_id": "a"}], "metadata": [{"key": "k"}',
    '{"order_id": "a"}]}',
    '[{"order_id": "a"}]',
    '"{\\"order_id\\": \\"a\\"}"',
    "{'order_id': 'a'}",
    '{"order_id": "a",}',
    '{"order_id": "tab\tinside"}',
    '{"items": [{"price": NaN}]}',
    '{"items": [{"quantity": 01}]}',
    "null",
    "17",
    "\r",
    "{}",
    ' \t{ "order_id" : "spaced" } \r',
    '{"ORDER_ID": "wrong case", "order_\\u0069d": "escaped name"}',
    '{"order_id": "first", "order_id": "last", "tip": 1, "tip": "last", "x": 1, "x": null}',
    '{"customer": {"customer_id": 1, "customer_id": "2"}}',
    '{"customer": {"customer_id": "x", "customer_id": 2}}',
    '{"customer": 5, "customer": {"name": "n"}}',
    '{"order_id": 12, "timestamp": {"b": [true, "x"], "a": 1.5}}',
    '{"order_id": "", "customer": "", "items": "", "payment": [], "metadata": {}}',
    '{"items": [1, {"quantity": 2}, "{\\"quantity\\": 3}", [], null], "order_id": "after"}',
    '{"items": [{"quantity": 2.0, "price": "NaN"}, {"quantity": 1e2, "price": 7}]}',
    '{"items": [{"quantity": 2147483648}, {"quantity": -2147483648, "price": "1.5"}]}',
    '{"customer": {"customer_id": 9223372036854775808, "name": "a\\": \\"b\\\\"}}',
    '{"note": "[brackets]", "": "", "q\\"uote": "line\\nfeed \\ud842\\udfb7"}',
    '{"customer": {"loyalty": 1}, "error": "a member like any other", "values": [1]}',
]


def _random_value(rng, data_type):
    if rng.random() < 0.12:
        return rng.choice(
            [None, "", "7", 'a"\\:', 3, -2.5, 2**40, True, [], {}, [1], {"key": 1}]
        )
    if isinstance(data_type, StructType):
        fields = [
            (f.name, _random_value(rng, f.dataType))
            for f in data_type
            if rng.random() < 0.9
        ]
        fields += [("extra", _random_value(rng, StringType()))] * (rng.random() < 0.3)
        return dict(rng.sample(fields, len(fields)))
    if isinstance(data_type, ArrayType):
        return [
            _random_value(rng, data_type.elementType) for _ in range(rng.randrange(3))
        ]
    if isinstance(data_type, StringType):
        return "".join(rng.choices('ab "\\{}[]:,é\n𠮷', k=rng.randrange(6)))
    return rng.randrange(99) if isinstance(data_type, IntegralType) else rng.random()


def _lines(spark, lines):
    return from_rows(spark, enumerate(lines), "n int, value string")


def test_parsing_and_rescue_match_reference_implementation(spark):
    schema = as_schema(ORDER_SCHEMA)
    rng = random.Random(3)
    valid_lines = [
        json.dumps(_random_value(rng, schema), ensure_ascii=n % 2) for n in range(1500)
    ]
    lines = [
        *EDGE_CASE_LINES,
        *valid_lines,
        *(line[: rng.randint(1, len(line))] for line in valid_lines[:200]),
    ]

    parsed_rows = parse_json_lines(
        _lines(spark, lines), schema, misfits=TypeMismatchPolicy.RESCUE
    ).collect()

    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        line, actual = lines[row.n], row.asDict(recursive=True)
        record = json_object(line)
        assert actual[CORRUPT] == (line if record is None else None), line
        assert {name: actual[name] for name in schema.names} == cast_json_value(
            record or {}, schema
        ), line
        assert json.loads(actual[RESCUED_COLUMN] or "null") == extract_rescued_fields(
            record or {}, schema
        ), line


def test_preserves_original_number_formatting(spark):
    numbers = [
        "1.10",
        "1.1",
        "1e3",
        "-0",
        "1E+400",
        "12345678901234567.89",
        '[2.50,{"a":"1.0","b":1e-400}]',
    ]
    lines = [
        f'{{"id": {n}, "tags": [{{"value": {n}}}], "extra": {n}}}' for n in numbers
    ]
    schema = "id string, tags array<struct<value: string>>"
    parsed_df = parse_json_lines(
        _lines(spark, lines), schema, misfits=TypeMismatchPolicy.RESCUE
    )
    actual = parsed_df.orderBy("n").select("id", "tags.value", RESCUED_COLUMN).collect()
    assert actual == [(n, [n], f'{{"extra":{n}}}') for n in numbers]


def test_skips_blank_lines(spark):
    assert parse_json_lines(_lines(spark, ["", " ", "\t "]), "a int").count() == 0


def test_preserves_long_string_in_record_with_type_mismatch(spark):
    note = '\\"x' * 200_000
    (row,) = parse_json_lines(
        _lines(spark, [json.dumps({"note": note, "count": "many"})]),
        "note string, count int",
    ).collect()
    assert (row.note, row["count"]) == (note, None)


def test_downstream_filter_does_not_reparse_json(spark):
    parsed_df = parse_json_lines(
        spark.range(9).selectExpr("string(id) AS value"), ORDER_SCHEMA
    )
    filtered_df = parsed_df.filter("order_id IS NOT NULL AND customer.customer_id > 0")
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(parsed_df).count("from_json")
        > 0
    )


def test_rejects_types_unsupported_by_json(spark):
    with pytest.raises(TypeError, match="binary"):
        parse_json_lines(_lines(spark, []), "picture binary")
