import pytest

from sluice.cli import main
from sluice.tables.table import Table
from tests.support import assert_same_rows, land


def _run_cli(*args):
    main([str(arg) for arg in args])


def test_sample_orders_load_and_table_maintenance(
    spark, tmp_path, inbox, table_name, capsys
):
    _run_cli("sample-orders", "--landing", inbox, "--count", 50)
    path_args = (
        "--landing",
        inbox,
        "--tables",
        tmp_path / "t",
        "--checkpoint",
        tmp_path / "c",
    )
    _run_cli("load-orders", *path_args, "--table-name", table_name, "--no-upkeep")
    assert "quarantine" in capsys.readouterr().out

    maintenance_args = (
        "--cluster-by",
        "order_id",
        "--retain-hours",
        0,
        "--expired-list",
        tmp_path / "expired",
    )
    _run_cli(
        "upkeep",
        "--table",
        tmp_path / "t/merged",
        "--table-name",
        table_name,
        *maintenance_args
    )
    assert capsys.readouterr().out == "3 partitions rewritten, 3 files expired\n"
    assert spark.read.csv(str(tmp_path / "expired"), header=True).count() == 3
    assert spark.table(table_name).select("order_id").distinct().count() == 50


def test_ingest_exits_with_name_of_rejected_file(spark, tmp_path, inbox):
    land(inbox, "a.txt", ["n", "1"])
    land(inbox, "b.txt", ["n;extra", "2;x"], second=1)
    path_args = (
        "--landing",
        inbox,
        "--table",
        tmp_path / "t",
        "--state",
        tmp_path / "s",
    )
    ingest_args = (
        "ingest",
        *path_args,
        "--format",
        "csv",
        "--separator",
        ";",
        "--infer-types",
    )
    with pytest.raises(SystemExit, match="b.txt has columns outside the schema: extra"):
        _run_cli(*ingest_args, "--new-columns", "fail")
    _run_cli(*ingest_args, "--new-columns", "add")
    assert_same_rows(
        Table(spark, str(tmp_path / "t")).read().select("n", "extra"),
        [(1, None), (2, "x")],
    )


def test_rescued_columns_can_be_promoted(spark, tmp_path, inbox):
    land(inbox, "a.csv", ["n,extra", "1,2.5"])
    path_args = ("--table", tmp_path / "t", "--state", tmp_path / "s")
    _run_cli(
        "ingest",
        *path_args,
        "--landing",
        inbox,
        "--format",
        "csv",
        "--schema",
        "n int",
        "--new-columns",
        "rescue"
    )
    _run_cli("promote", *path_args, "--columns", "extra double")
    assert_same_rows(
        Table(spark, str(tmp_path / "t")).read().select("n", "extra"), [(1, 2.5)]
    )


def test_load_members_populates_gold_table(spark, tmp_path, inbox, capsys):
    land(inbox, "a.csv", ["id,created_date,balance", "1,2021-06-30,2.5"])
    _run_cli("load-members", "--landing", inbox, "--tables", tmp_path / "t")
    assert "2021-06" in capsys.readouterr().out


def test_maintenance_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="No table has been created"):
        _run_cli("upkeep", "--table", tmp_path)


def test_queries_are_listed_and_run(spark, tmp_path, data_root, capsys):
    _run_cli("queries")
    assert "top_paid_employees: The best-paid" in capsys.readouterr().out
    _run_cli(
        "query",
        "top_paid_employees",
        "--data",
        data_root / "sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
