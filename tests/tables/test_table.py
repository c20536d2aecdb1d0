from datetime import date
from functools import partial
from itertools import count

import pytest

from sluice.sources.rows import as_schema, from_rows
from sluice.tables.compaction import AutoCompaction
from sluice.tables.conform import SchemaMismatch, resolve_write_schema
from sluice.tables.table import Table, TableProperties, make_write_id
from tests.faults import crash_after_renames
from tests.support import assert_same_rows

SCHEMA = "n bigint, part string"


def test_special_partition_values_round_trip_by_path_and_by_name(
    spark, tmp_path, table_name
):
    values = [
        "007",
        "a/b",
        "it's",
        "a b=c%20+",
        "Å",
        "å",
        "[x]*",
        "_hidden",
        " ",
        "..",
        None,
    ]
    folder = tmp_path / "it's 100% here"
    table = Table(spark, str(folder), ["part"], table_name).create(SCHEMA)
    assert spark.table(table_name).count() == table.read().count() == 0
    for _ in range(2):
        table.append(from_rows(spark, enumerate([*values, ""]), SCHEMA))

    expected = 2 * list(enumerate([*values, None]))
    assert_same_rows(Table(spark, str(folder)).read(), expected)
    assert_same_rows(table.read(table.file_names()), expected)
    assert_same_rows(spark.table(table_name), expected)
    assert_same_rows(spark.read.schema(SCHEMA).parquet(str(folder)), expected)


def test_append_is_idempotent_per_application_and_version_across_restarts(
    spark, tmp_path
):
    df = from_rows(spark, [(1, "a")], SCHEMA)
    attempts = [("a/b", 2), ("a/b", 2), ("a/b", 1), ("..", 2), ("a/b", 1)]
    outcomes = [
        Table(spark, str(tmp_path)).append(df, make_write_id(*attempt))
        for attempt in attempts
    ]
    assert [outcome is not None for outcome in outcomes] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert Table(spark, str(tmp_path)).read().count() == 3


@pytest.mark.parametrize("operation", [Table.append, Table.overwrite])
def test_retried_write_applies_exactly_once_after_crash_at_any_rename(
    spark, tmp_path, operation
):
    old_rows = [(1, "a"), (2, "b")]
    new_rows = [(3, "a"), (4, "c")]
    for renames in count():
        folder = str(tmp_path / str(renames))
        Table(spark, folder, ["part"]).append(from_rows(spark, old_rows, SCHEMA))
        write = partial(
            operation, Table(spark, folder), from_rows(spark, new_rows, SCHEMA), "w"
        )
        crashed = crash_after_renames(renames, write)
        write()
        assert_same_rows(
            Table(spark, folder).read(),
            old_rows + new_rows if operation is Table.append else new_rows,
        )
        if not crashed:
            break
    assert renames >= 4


def test_catalog_table_never_returns_partial_write_after_crash_at_any_rename(
    spark, tmp_path, table_name
):
    old_rows = [(1, "a"), (2, "b")]
    new_rows = [(3, "a"), (4, "c")]
    outcomes = set()
    for renames in count():
        table = Table(
            spark, str(tmp_path / str(renames)), ["part"], f"{table_name}{renames}"
        )
        table.append(from_rows(spark, old_rows, SCHEMA))
        write = partial(table.overwrite, from_rows(spark, new_rows, SCHEMA), "w")
        crashed = crash_after_renames(renames, write)
        spark.catalog.refreshTable(table.name)
        try:
            outcomes.add(tuple(sorted(spark.table(table.name).collect())))
        except Exception as error:
            assert "write-half-done" in str(error)
            outcomes.add("refused")
        write()
        assert_same_rows(spark.table(table.name), new_rows)
        if not crashed:
            break
    assert outcomes == {tuple(old_rows), "refused", tuple(new_rows)}


def test_new_partitions_are_registered_without_listing_table(
    spark, tmp_path, table_name, monkeypatch
):
    schema = "n bigint, day date, part string"
    rows = [(1, date(2025, 3, 1), "a:b"), (2, None, None)]
    table = Table(spark, str(tmp_path / "t"), ["day", "part"], table_name).create(
        schema
    )
    monkeypatch.delattr("sluice.tables.catalog.register")
    table.append(from_rows(spark, rows, schema))
    assert_same_rows(spark.table(table_name), rows)


def test_properties_are_persisted_and_visible_in_catalog(spark, tmp_path, table_name):
    folder = str(tmp_path / "t")
    properties = TableProperties(record_changes=True, auto_compact=False)
    table = Table(spark, folder, name=table_name, properties=properties)
    table.append(spark.range(0, 3, numPartitions=3))
    AutoCompaction(max_small_files=1).after_write(Table(spark, folder), None)
    assert (
        Table(spark, folder).properties == properties and len(table.file_names()) == 3
    )
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect())[
            "sluice.record_changes"
        ]
        == "true"
    )


def test_incomplete_write_blocks_reads_until_recovered(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"]).create(SCHEMA)
    rows = [(1, "a"), (2, "b")]
    assert crash_after_renames(2, partial(table.append, from_rows(spark, rows, SCHEMA)))
    with pytest.raises(RuntimeError, match="half done"):
        table.read()
    table.recover()
    assert_same_rows(table.read(), rows)


def test_failed_write_job_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).create("n bigint")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(8).selectExpr("1 div id AS n"), "w")
    assert table.read().count() == 0 and table.written("w") is None


def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, tmp_path, table_name
):
    table = Table(spark, str(tmp_path / "t"), ["part"], table_name)
    table.append(from_rows(spark, [(1, "a")], SCHEMA))
    files_before = table.file_names()
    new_column_df = from_rows(spark, [("x", "a")], "note string, part string")
    with pytest.raises(SchemaMismatch, match="'note' is not in the table"):
        table.append(new_column_df)
    assert table.schema == as_schema(SCHEMA)

    table.append(new_column_df, add_columns=True)
    assert set(files_before) < set(table.file_names())
    expected = [(1, "a", None), (None, "a", "x")]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.table(table_name).select("n", "part", "note"), expected)


def test_nested_fields_resolve_by_name_and_support_schema_evolution(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(
        from_rows(spark, [([(1, "x")],)], "items array<struct<a: bigint, b: string>>")
    )
    table.append(
        from_rows(spark, [([(2.5, 3)],)], "items array<struct<c: double, a: int>>"),
        None,
        True,
    )
    actual_df = table.read().selectExpr("inline(items)")
    assert_same_rows(actual_df, [(1, "x", None), (3, None, 2.5)])


@pytest.mark.parametrize(
    ("given", "column"),
    [
        ("n string", "n"),
        ("n double", "n"),
        ("small bigint", "small"),
        ("s struct<a: array<string>>", "s.a[]"),
        ("s struct<b: int>", "s.b"),
    ],
)
def test_schema_mismatch_error_identifies_column(spark, given, column):
    table_schema = as_schema("n bigint, small int, s struct<a: array<int>>")
    with pytest.raises(SchemaMismatch) as exc_info:
        resolve_write_schema(table_schema, as_schema(given), add_columns=False)
    assert exc_info.value.column == column


def test_table_can_be_created_over_existing_parquet_folder(spark, tmp_path):
    from_rows(spark, [(1, "a")], SCHEMA).write.partitionBy("part").parquet(
        str(tmp_path / "t")
    )
    table = Table(spark, str(tmp_path / "t"), ["part"]).create(SCHEMA)
    table.append(from_rows(spark, [(2, "a")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "a")])
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, str(tmp_path / "t"), ["n"])


def test_commit_rejects_rewrite_of_concurrently_removed_files(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(from_rows(spark, [(1, "a")], SCHEMA))
    files = table.file_names()
    staged = table.stage(table.read())
    table.overwrite(table.read())
    with pytest.raises(RuntimeError, match="Another job"):
        table.commit(staged, replaces=files)
    assert table.read().count() == 1
