import time

from sluice.jobs.order_relay import serialize_orders, relay_orders, route_messages
from sluice.sources.rows import from_rows
from sluice.sources.synthetic import sample_order_stream
from tests.support import assert_same_rows


def test_routes_messages_by_validity_and_preserves_payload(spark):
    # Synthetic test data, including the malformed messages.
    expected = [
        (
            "good",
            "A",
            '{"customer": {"customer_id": 1}, "order_id": "A", "items": [{"quantity": "two"}]}',
        ),
        (
            "good",
            "B",
            '{"items": [1, {"quantity": 2}], "order_id": "B", "customer": {"customer_id": 1}}',
        ),
        ("bad", "C", '{"order_id": "C", "customer": {"customer_id": "guest"}}'),
        ("bad", None, '{"order_id": "D", "customer": {"customer_id": 1}} and more'),
        ("bad", None, '{"order_id": "E", "customer": {"customer_id": 1}, "items": ['),
        ("bad", None, None),
    ]
    messages_df = from_rows(spark, (row[2:] for row in expected), "value string")
    assert_same_rows(route_messages(messages_df, "good", "bad"), expected)


def test_relay_uses_continuous_processing_and_checkpoints_progress(spark, tmp_path):
    messages_df = serialize_orders(sample_order_stream(spark, per_second=50))
    deadline = time.monotonic() + 60
    with relay_orders(messages_df, str(tmp_path), "memory", name="relayed") as run:
        while not (
            spark.table("relayed").count()
            and any((tmp_path / "commits").glob("[0-9]*"))
        ):
            assert (
                run.query.isActive and time.monotonic() < deadline
            ), run.query.exception()
            time.sleep(0.2)
        assert "ContinuousScan" in run.query._jsq.explainInternal(False)
    assert_same_rows(
        spark.table("relayed").select("topic").distinct(), [("orders_valid",)]
    )
