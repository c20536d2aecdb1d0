from datetime import date

import pytest

from sluice.session import scoped_settings
from sluice.sources.csv_lines import csv_files
from sluice.sources.landing import ARRIVAL_COLUMN, Landing, stable_splits
from sluice.sources.records import TypeMismatchPolicy
from sluice.sources.rows import as_schema
from tests.support import assert_same_rows, land

SCHEMA = "id bigint, name string, joined date"


@pytest.fixture
def files(spark, tmp_path):
    # Synthetic test data: CSV uploads with malformed lines and schema drift in the headers.
    plain_lines = [
        "",
        " \t",
        "id,name,joined",
        "1, Ann ,2024-02-29",
        "",
        "id,name,joined",
        '2,"",x',
    ]
    land(tmp_path, "z/plain.csv", [*plain_lines, "3,short", '4,"open,2024-01-01'])
    drifted_lines = [
        "zone,name,ID,id,name,a.b",
        'n,"B ""b"", jr",9,5,second,\\é\t',
        ",,,,,",
    ]
    land(tmp_path, "a/drifted.csv", drifted_lines, second=1)
    land(tmp_path, "a/header only.csv", ["phone"], second=1)
    land(tmp_path, "a/no header.csv", ["", " "], second=2)
    with csv_files(Landing(str(tmp_path)).read(spark, "text")) as parsed_files:
        yield parsed_files


def test_headers_are_listed_in_arrival_order(files):
    actual = [
        (header.file_name, header.beyond(["id", "name"])) for header in files.headers
    ]
    assert actual == [
        ("z/plain.csv", ["joined"]),
        ("a/drifted.csv", ["zone", "ID", "a.b"]),
        ("a/header only.csv", ["phone"]),
    ]


def test_fields_resolve_by_name_and_schema_mismatches_mark_record_corrupt(files):
    assert_same_rows(
        files.records(as_schema(SCHEMA)).drop("file_name", ARRIVAL_COLUMN),
        [
            (1, " Ann ", date(2024, 2, 29), None),
            (None, "name", None, "id,name,joined"),
            (2, None, None, '2,"",x'),
            (None, None, None, "3,short"),
            (None, None, None, '4,"open,2024-01-01'),
            (5, 'B "b", jr', None, None),
            (None, None, None, None),
        ],
    )


def test_rescue_captures_type_mismatches_and_unknown_columns(files):
    records_df = files.records(as_schema(SCHEMA), TypeMismatchPolicy.RESCUE).filter(
        "_corrupt_record IS NULL"
    )
    assert_same_rows(
        records_df.select("id", "_rescued_data"),
        [
            (1, None),
            (None, '{"id":"id","joined":"joined"}'),
            (2, '{"joined":"x"}'),
            (5, '{"ID":"9","a.b":"\\\\é\\t","zone":"n"}'),
            (None, None),
        ],
    )


def test_corrupt_record_detection_is_unaffected_by_column_pruning(files):
    assert (
        files.records(as_schema(SCHEMA)).filter("_corrupt_record IS NULL").count() == 3
    )


@pytest.mark.parametrize(
    ("line_end", "names"), [(None, ["id", "name"]), ("\n", ["id", "name\r"])]
)
def test_carriage_return_ends_line_unless_line_separator_is_set(
    spark, tmp_path, line_end, names
):
    land(tmp_path, "spreadsheet.csv", ["\ufeffid,name\r", "1,Ann\r"])
    with csv_files(
        Landing(str(tmp_path), line_end=line_end).read(spark, "text")
    ) as files:
        (header,) = files.headers
    assert header.names == names


def test_multi_split_read_preserves_header_and_row_order(spark, tmp_path):
    land(
        tmp_path,
        "big.csv",
        [*[" " * 50] * 100, "name,id", *(f"n,{n}" for n in range(3000))],
    )
    with scoped_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1500"}
    ), stable_splits(spark):
        with csv_files(Landing(str(tmp_path)).read(spark, "text")) as files:
            records_df = files.records(as_schema(SCHEMA))
            rows = (
                records_df.orderBy(ARRIVAL_COLUMN)
                .select("id", f"{ARRIVAL_COLUMN}.block")
                .collect()
            )
    assert [row.id for row in rows] == list(range(3000))
    assert len({row.block for row in rows}) > 10
