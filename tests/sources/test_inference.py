import pytest

from sluice.sources.inference import field_paths, infer_json_schema, pin_csv_schema
from sluice.sources.landing import Landing
from sluice.sources.rows import from_rows
from tests.by_hand import json_object, infer_json_path_types
from tests.support import land

# Synthetic test data: records with schema drift and intentionally malformed lines.
JSON_LINES = [
    '{"n": 1, "x": 1, "whole_float": 1.0, "exp": 1e2, "mix": 1, "none": null, "day": "2025-03-01"}',
    '{"n": -5, "x": 0.5, "mix": "1", "shape": {"a": 1}, "empty": [], "grid": [[1], [2.5, null]]}',
    '{"shape": [1], "items": [{"p": 1}, null, {"q": true, "P": "upper"}], "a.b`c": {"OBJECT<": 1}}',
    '{"nested": {"Key": 1}, "flag": true, "twice": "first", "twice": 2, "select": 1, "1st": 1}',
    '{"nested": {"key": "lower"}, "flag": 0}',
    '{"trailing": 1} text',
    '[{"listed": 1}]',
    '{"cut": ',
    "",
]


@pytest.fixture
def uploads(tmp_path):
    landing_dir = tmp_path / "landing"
    first_file_lines = [
        "small,big,real,day,flag,mix,void",
        "1,1,1,2024-01-01,true,1,",
        "x,malformed",
    ]
    land(landing_dir, "a.csv", first_file_lines)
    land(
        landing_dir, "b.csv", ["mix,real,big,Small", "true,2.5,2147483648,a"], second=1
    )
    land(landing_dir, "c.csv", ["small,unused,small"], second=2)
    return Landing(str(landing_dir))


def test_infers_narrowest_type_for_each_csv_column(spark, tmp_path, uploads):
    saved_schema = pin_csv_schema(
        spark, uploads, str(tmp_path / "s"), hints="mix date, absent int"
    )
    assert saved_schema.notes["profile"] == [
        ["small", 2, 1, "int"],
        ["big", 2, 2, "bigint"],
        ["real", 2, 2, "double"],
        ["day", 1, 1, "date"],
        ["flag", 1, 1, "boolean"],
        ["mix", 2, 2, "string"],
        ["void", 1, 0, "string"],
        ["Small", 1, 1, "string"],
        ["unused", 1, 0, "string"],
    ]
    assert saved_schema.schema["mix"].dataType.simpleString() == "date"
    assert "absent" not in saved_schema.schema.names


def test_reuses_saved_schema_without_reading_source_files(spark, tmp_path, uploads):
    saved_schema = pin_csv_schema(spark, uploads, str(tmp_path / "s"))
    assert (
        pin_csv_schema(spark, Landing(str(tmp_path / "nowhere")), str(tmp_path / "s"))
        == saved_schema
    )


def test_unhinted_columns_are_strings_when_inference_is_disabled(
    spark, tmp_path, uploads
):
    saved_schema = pin_csv_schema(
        spark, uploads, str(tmp_path / "s"), infer_types=False, hints="big bigint"
    )
    column_types = {
        field.name: field.dataType.simpleString() for field in saved_schema.schema
    }
    assert column_types == dict.fromkeys(column_types, "string") | {"big": "bigint"}


def test_json_path_types_match_reference_implementation(spark):
    lines_df = from_rows(
        spark, ((line,) for line in JSON_LINES), "value string"
    ).repartition(3)
    expected = infer_json_path_types(list(map(json_object, JSON_LINES)), "")
    assert dict(field_paths(infer_json_schema(lines_df))) == expected
    untyped_paths = dict(field_paths(infer_json_schema(lines_df, infer_types=False)))
    assert untyped_paths.keys() == expected.keys() and set(untyped_paths.values()) == {
        "string",
        "struct",
        "array",
    }
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_infers_empty_schema_without_valid_json_records(spark):
    assert infer_json_schema(from_rows(spark, [("text",)], "value string")).names == []
