from datetime import date

import pytest
from sluice.sources.rows import from_rows
from sluice.tables import catalog
from sluice.tables.table import Table
from tests.support import assert_same_rows, utc


def test_column_statistics_round_trip_through_catalog(spark, tmp_path, table_name):
    schema = (
        "x double, text string, void string, at timestamp, tags array<int>, day date"
    )
    rows = [
        (
            -1.5,
            "𠮷é",
            None,
            utc(1969, 12, 31, 23, 59, 59, 500_000),
            [1],
            date(1970, 1, 3),
        ),
        (1e30, "", None, utc(1970, 1, 1, 0, 0, 7, 999_999), None, None),
    ]
    Table(spark, str(tmp_path / "t"), ["day"], table_name).append(
        from_rows(spark, rows, schema)
    )
    with pytest.raises(ValueError, match="analyze it first"):
        catalog.column_statistics(spark, table_name)
    catalog.analyze(spark, table_name)
    assert_same_rows(
        catalog.column_statistics(spark, table_name),
        [
            ("x", 2, 0, 2, -1.5, 1e30, None),
            ("text", 2, 0, 2, None, None, 2),
            ("void", 2, 2, 0, None, None, None),
            ("at", 2, 0, 2, -1.0, 7.0, None),
            ("day", 2, 1, 1, 2.0, 2.0, None),
        ],
    )


def test_register_preserves_properties_and_rejects_location_change(
    spark, tmp_path, table_name
):
    schema = spark.range(1).schema
    properties = {"team": "o'clock\\"}
    for _ in range(2):
        catalog.register(
            spark, table_name, str(tmp_path / "a"), schema, properties=properties
        )
    assert (
        properties.items()
        <= dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).items()
    )
    with pytest.raises(ValueError, match="already names"):
        catalog.register(spark, table_name, str(tmp_path / "b"), schema)
