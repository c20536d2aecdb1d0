import pytest

from sluice.jobs.order_load import get_order_line_table, upsert_orders
from sluice.streaming.run import AVAILABLE_NOW
from sluice.tables.table import TableProperties
from tests.jobs.test_order_load import REFERENCE_TIME, order
from tests.support import assert_same_rows, land

N_STORED, BATCHES = 3_000, range(1, 5)


@pytest.fixture
def load_backlog(spark, tmp_path, inbox, monkeypatch):
    """Return a function that seeds a table with synthetic orders, then upserts a backlog of batches.

    Each batch updates a few seeded orders and the most recently inserted order.
    """
    monkeypatch.setattr("sluice.tables.merge.TARGET_FILE_BYTES", 80_000)

    def load(properties):
        table = get_order_line_table(
            spark, str(tmp_path / "lines"), properties=properties
        )

        def run_upsert():
            upsert_orders(
                str(inbox),
                table,
                str(tmp_path / "checkpoint"),
                AVAILABLE_NOW,
                1,
                REFERENCE_TIME,
            ).finish()

        land(inbox, "0.json", [order(f"S{n}", ("x", 0)) for n in range(N_STORED)])
        run_upsert()
        for n in BATCHES:
            order_ids = [
                *(f"S{index}" for index in range(n, N_STORED, 500)),
                f"N{n - 1}",
                f"N{n}",
            ]
            land(
                inbox,
                f"{n}.json",
                [order(order_id, ("x", n)) for order_id in order_ids],
                n,
            )
        run_upsert()
        expected = [
            (f"S{n}", n % 500 if n % 500 in BATCHES else 0) for n in range(N_STORED)
        ]
        expected += [(f"N{n - 1}", n) for n in BATCHES] + [("N4", 4)]
        assert_same_rows(table.read().select("order_id", "quantity"), expected)
        return table

    return load


def _count_replaced_rows(table):
    return table.spark.read.parquet(
        (table.control / "retired").path, recursiveFileLookup=True
    ).count()


def test_backlog_rewrites_table_once_with_default_properties(load_backlog):
    assert _count_replaced_rows(load_backlog(TableProperties())) < N_STORED + 50
