import json
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from sluice.jobs.order_load import (
    OrderLoad,
    get_order_line_table,
    run_order_load,
    upsert_orders,
)
from sluice.sources.landing import Landing
from sluice.streaming.run import AVAILABLE_NOW
from sluice.tables.table import Table
from tests.faults import crash_after_renames
from tests.support import assert_same_rows, land, collect_sorted_rows, utc

REFERENCE_TIME = utc(2025, 3, 17)


def order(order_id, *items, customer_id=7, country="North"):
    """Build a synthetic order as a JSON line from ``(item_id, quantity)`` pairs."""
    return json.dumps(
        {
            "order_id": order_id,
            "customer": {"customer_id": customer_id, "address": {"country": country}},
            "items": [
                item and {"item_id": item[0], "quantity": item[1], "price": 2}
                for item in items
            ],
        }
    )


# Synthetic test data, including the truncated line.
FIRST_FILE_LINES = [
    order("A", ("x", 1), ("y", 1), None),
    order("B"),
    order(None, ("x", 1)),
    '{"order_id": "C',
    "",
]
SECOND_FILE_LINES = [
    order("A", ("x", 2), ("x", 3), country=""),
    order("D", ("x", 1), customer_id="guest"),
]


def _lines(table):
    return table.read().select(
        "order_id", "item_id", "quantity", "country", "file_name"
    )


def _assert_both_files_are_loaded(load):
    unchanged_row = ("A", "y", 1, "North", "1.json")
    updated_row = ("A", "x", 3, None, "2.json")
    assert_same_rows(_lines(load.merged), [unchanged_row, updated_row])
    assert load.appended.read().count() == 5
    quarantine_df = load.quarantine.read().select(
        "order_id", "is_valid", "_corrupt_record"
    )
    assert_same_rows(
        quarantine_df,
        [(None, False, None), (None, False, FIRST_FILE_LINES[3]), ("D", False, None)],
    )
    ledger_df = load.file_ledger.read().drop("batch_no")
    assert_same_rows(
        ledger_df, [("1.json", 4, 1, 1, 2, 1, 3), ("2.json", 2, 0, 1, 1, 0, 2)]
    )


def test_load_resumes_from_checkpoint_and_is_noop_without_new_files(
    spark, tmp_path, inbox, table_name
):
    paths = (str(inbox), str(tmp_path / "tables"), str(tmp_path / "checkpoint"))
    run_load = partial(run_order_load, spark, *paths, table_name, clock=REFERENCE_TIME)
    land(inbox, "1.json", FIRST_FILE_LINES)
    run_load()
    land(inbox, "2.json", SECOND_FILE_LINES, second=1)
    load = run_load().load
    files_before = {role: table.file_names() for role, table in load.tables.items()}

    report = run_load()

    _assert_both_files_are_loaded(load)
    assert {
        role: table.file_names() for role, table in load.tables.items()
    } == files_before
    assert (
        spark.table(table_name).count(),
        spark.table(f"{table_name}_log").count(),
    ) == (2, 5)
    expected_counts = {"appended": 5, "merged": 2, "quarantine": 3, "file_ledger": 2}
    assert dict(report.row_counts().collect()) == expected_counts
    assert collect_sorted_rows(
        report.stream_status.select("is_active", "recent_batches")
    ) == [(False, 0)]


@pytest.mark.parametrize("renames", [3, 9, 14])
def test_restart_completes_partially_committed_batch(
    spark, tmp_path, inbox, stream_settings, renames
):
    line_tables = (
        get_order_line_table(spark, str(tmp_path / name))
        for name in ("appended", "merged")
    )
    auxiliary_tables = (
        Table(spark, str(tmp_path / name)) for name in ("quarantine", "ledger", "audit")
    )
    load = OrderLoad(*line_tables, *auxiliary_tables)
    settings = replace(stream_settings, name="orders")

    def run_load():
        load.from_files(spark, Landing(str(inbox)), settings).finish()

    land(inbox, "1.json", FIRST_FILE_LINES)
    run_load()
    land(inbox, "2.json", SECOND_FILE_LINES, second=1)
    assert crash_after_renames(renames, run_load)
    run_load()

    _assert_both_files_are_loaded(load)
    audit_df = load.batch_audit.read().filter("duration_millis >= 0")
    actual_df = audit_df.select("stream_name", "batch_no", "n_records")
    assert_same_rows(actual_df, [("orders", 0, 4), ("orders", 1, 2)])


def test_upsert_breaks_timestamp_ties_by_file_name_regardless_of_read_order(
    spark, tmp_path, inbox
):
    table = get_order_line_table(spark, str(tmp_path / "lines"))
    for name, quantity in [("b.json", 2), ("a.json", 1)]:
        land(inbox, name, [order("A", ("x", 0)), order("A", ("x", quantity))])
        upsert_orders(
            str(inbox), table, str(tmp_path / "checkpoint"), AVAILABLE_NOW
        ).finish()
    assert_same_rows(_lines(table), [("A", "x", 2, "North", "b.json")])


def test_topic_messages_are_merged_in_offset_order(
    spark, tmp_path, inbox, stream_settings
):
    land(
        inbox, "log", [f"9|{order('A', ('x', 9))}", f"10|{order('A', ('x', 10))}", "11"]
    )
    fields = F.split("value", r"\|")
    messages_df = (
        Landing(str(inbox))
        .stream(spark, "text")
        .select(
            F.get(fields, 1).cast("binary").alias("value"),
            F.lit("orders").alias("topic"),
            F.lit(0).alias("partition"),
            fields[0].cast("bigint").alias("offset"),
            F.lit(REFERENCE_TIME).alias("timestamp"),
        )
    )
    load = OrderLoad(merged=get_order_line_table(spark, str(tmp_path / "lines")))
    load.from_messages(messages_df, stream_settings).finish()
    assert_same_rows(_lines(load.merged), [("A", "x", 10, "North", "orders/0")])
