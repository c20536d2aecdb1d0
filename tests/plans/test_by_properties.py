"""Check invariants of queries whose results contain approximations, file counts or free-form JSON."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import pairwise

import pytest

from sluice.plans import all_queries
from sluice.plans.feed_sql import SHOP_ORDERS_CTES
from sluice.plans.staff_joins import employees_with_location
from sluice.sources.datasets import ORDER_SCHEMA, SCHEMAS, load
from sluice.sources.rows import as_schema, from_rows
from tests.by_hand import (
    is_quantile,
    json_object,
    infer_json_path_types,
    extract_rescued_fields,
    cast_json_value,
)
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture
def run(spark, data_dir):
    return lambda name, **options: all_queries()[name](spark, data_dir, **options)


@pytest.fixture
def sql(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield lambda query: connection.sql(query).fetchall()


@pytest.fixture
def json_records(sql):
    lines = sql("SELECT file_path, line FROM order_json_lines")
    return [
        (file_path, record)
        for file_path, line in lines
        if (record := json_object(line)) is not None
    ]


def test_json_schema_inference(run, json_records):
    expected = infer_json_path_types([record for _, record in json_records], "")
    assert_same_rows(run("json_schema_inference"), expected.items())


def test_json_drift_rescue(run, json_records):
    schema, expected = as_schema(ORDER_SCHEMA), []
    for file_path, record in json_records:
        order, rescued = cast_json_value(record, schema), extract_rescued_fields(
            record, schema
        )
        coupon = record.get("coupon") if isinstance(record.get("coupon"), str) else None
        ids = (order["order_id"], (order["customer"] or {}).get("customer_id"))
        rescued_names = rescued and ",".join(sorted(rescued))
        expected.append(
            (
                file_path,
                *ids,
                rescued_names,
                coupon,
                json.dumps(rescued, sort_keys=True),
            )
        )
    actual = [
        (*row, json.dumps(json.loads(rescued or "null"), sort_keys=True))
        for *row, rescued in collect_sorted_rows(run("json_drift_rescue"))
    ]
    assert_same_rows(actual, expected)


def test_json_drift_add_columns(run, json_records):
    schema = as_schema(ORDER_SCHEMA)
    non_null_counts = dict.fromkeys(
        [*schema.names, *(name for _, record in json_records for name in record)], 0
    )
    for _, record in json_records:
        if not set(extract_rescued_fields(record, schema) or ()) & set(schema.names):
            for name, value in record.items():
                non_null_counts[name] += value is not None
    expected = [
        (name, n_values, name not in schema.names)
        for name, n_values in non_null_counts.items()
    ]
    assert_same_rows(run("json_drift_add_columns"), expected)


def test_json_drift_stop(run, sql, json_records):
    schema = as_schema(ORDER_SCHEMA)
    status = "loaded"
    expected = []
    for (file_path,) in sql(
        "SELECT file_path FROM order_json_lines GROUP BY 1 ORDER BY max(landed_at), 1"
    ):
        records = [
            record for source_path, record in json_records if source_path == file_path
        ]
        if status != "loaded":
            status = "waiting"
        elif any(set(record) - set(schema.names) for record in records):
            status = "refused"
        n_valid = sum(
            extract_rescued_fields(record, schema) is None for record in records
        )
        expected.append((file_path, status, n_valid if status == "loaded" else 0))
    assert_same_rows(run("json_drift_stop"), expected)


def test_ingest_capped_batches(run, sql):
    files = sql(
        "SELECT file_path, count(*), sum(strlen(line) + 1) FROM order_json_lines "
        "GROUP BY 1 ORDER BY max(landed_at), 1"
    )
    actual = collect_sorted_rows(run("ingest_capped_batches"))
    assert_same_rows([row[1:4] for row in actual], 2 * files)
    for limit_type, limit in {
        "files": 10,
        "bytes": math.ceil(sum(f[2] for f in files) / 4),
    }.items():
        batch_by_file, batches = {
            row[1]: row[4] for row in actual if row[0] == limit_type
        }, defaultdict(list)
        for file_path, _, n_bytes in files:
            assert batch_by_file[file_path] in (len(batches) - 1, len(batches))
            batches[batch_by_file[file_path]].append(
                1 if limit_type == "files" else n_bytes
            )
        assert all(sum(batch) <= limit or len(batch) == 1 for batch in batches.values())
        assert all(
            sum(batch + next_batch) > limit
            for batch, next_batch in pairwise(batches.values())
        )


def test_sql_well_paid_departments_with_known_data(spark, tmp_path):
    salaries = [
        ("A", 5000),
        ("A", 5001),
        ("B", 5000),
        ("C", None),
        (None, 9000),
        (None, None),
    ]
    employees = [
        (n, None, department, salary, None)
        for n, (department, salary) in enumerate(salaries)
    ]
    from_rows(spark, employees, SCHEMAS["employees"]).write.parquet(
        str(tmp_path / "employees.parquet")
    )
    run_query = partial(
        all_queries()["sql_well_paid_departments"], spark, str(tmp_path)
    )
    assert_same_rows(run_query(), [("A", 2, 5000.5), (None, 2, 9000.0)])
    assert_same_rows(
        run_query("SELECT department FROM employees GROUP BY 1 HAVING count(*) = 1"),
        [("B",), ("C",)],
    )


def test_stream_windows_with_late_orders(run, sql):
    event_times = sql(
        f"WITH {SHOP_ORDERS_CTES} SELECT order_timestamp FROM placed ORDER BY arrival"
    )
    watermark_delay, max_event_time, on_time_counts, total_counts = (
        timedelta(hours=2),
        None,
        Counter(),
        Counter(),
    )
    for ts in (ts for (ts,) in event_times if ts):
        hour, max_event_time = ts.replace(minute=0, second=0, microsecond=0), max(
            max_event_time or ts, ts
        )
        total_counts[hour] += 1
        on_time_counts[hour] += ts >= max_event_time - watermark_delay
    rows = collect_sorted_rows(run("stream_windows_with_late_orders"))
    actual_counts = {
        start: n for start, end, n in rows if end - start == timedelta(hours=1)
    }
    closed_windows = {
        hour
        for hour in total_counts
        if hour + timedelta(hours=1) <= max_event_time - watermark_delay
    }
    assert len(actual_counts) == len(rows) and set(actual_counts) <= closed_windows
    assert all(
        on_time_counts[hour] <= actual_counts.get(hour, 0) <= total_counts[hour]
        for hour in closed_windows
    )


def test_stream_auto_compaction(run, sql):
    actual = collect_sorted_rows(run("stream_auto_compaction"))
    expected_totals = sql(
        "SELECT nullif(customer.address.country, ''), count(*), count(*), "
        "sum(coalesce(len(items), 0)) FROM shop_orders GROUP BY 1"
    )
    assert_same_rows([row[:4] for row in actual], expected_totals)
    assert all(1 <= n_small_files <= 3 for *_, n_small_files in actual)


def test_line_total_quantiles(run, sql):
    amounts_by_country = dict(
        sql(
            "SELECT country, list(line_total ORDER BY line_total) FROM order_facts "
            "WHERE line_total IS NOT NULL GROUP BY 1"
        )
    )
    actual = collect_sorted_rows(run("line_total_quantiles"))
    expected = [
        (c, p, len(values))
        for c, values in amounts_by_country.items()
        for p in (0.25, 0.5, 0.75)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(
        is_quantile(value, amounts_by_country[country], p, 0.05)
        for country, p, _, value in actual
    )


def test_fact_summary_statistics(run, sql):
    stats_by_column = {
        row.column_name: row for row in run("fact_summary_statistics").collect()
    }
    for name in ("quantity", "price", "line_total"):
        row = stats_by_column.pop(name)
        ((values, *expected),) = sql(
            f"SELECT list(v ORDER BY v), count(v), avg(v), stddev_samp(v), min(v), max(v), NULL "
            f"FROM (SELECT {name}::DOUBLE AS v FROM order_facts) WHERE v IS NOT NULL"
        )
        actual = (
            row.n_values,
            row.mean,
            row.stddev,
            row.min_number,
            row.max_number,
            row.min_text,
        )
        assert_same_rows([actual], [expected])
        for p, value in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert is_quantile(value, values, p, 0.001) if values else value is None
    assert sorted(stats_by_column) == ["country", "product_name"]
    for name, row in stats_by_column.items():
        ((n_values, min_value, max_value),) = sql(
            f"SELECT count({name}), min({name}), max({name}) FROM order_facts"
        )
        assert tuple(row) == (name, n_values, *[None] * 7, min_value, max_value)


def test_channel_quantities_wide(run, sql):
    pivoted_df = run("channel_quantities_wide")
    channel_totals = sql(
        "SELECT channel, sum(quantity) FROM order_facts WHERE channel IS NOT NULL GROUP BY 1 ORDER BY 1"
    )
    assert [field.metadata["pivot_label"] for field in pivoted_df.schema[1:]] == [
        c for c, _ in channel_totals
    ]
    assert len({name.lower() for name in pivoted_df.columns}) == len(channel_totals) + 1
    column_totals = [
        sum(filter(None, values))
        for values in list(zip(*collect_sorted_rows(pivoted_df)))[1:]
    ]
    assert column_totals == [total or 0 for _, total in channel_totals]


def test_salary_outlier_filter(run, sql):
    employees = sql(
        "SELECT id, department, salary FROM employees WHERE salary IS NOT NULL ORDER BY 3"
    )
    actual = collect_sorted_rows(run("salary_outlier_filter"))
    salaries = [salary for *_, salary in employees]
    bounds = {row[3:] for row in actual}
    assert len(bounds) == bool(employees)
    for q1, q3, lower, upper in bounds:
        assert is_quantile(q1, salaries, 0.25, 0.05) and is_quantile(
            q3, salaries, 0.75, 0.05
        )
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert_same_rows(
            [row[:3] for row in actual],
            [r for r in employees if lower <= r[2] <= upper],
        )


def test_redistribute_employees(spark, run, sql):
    layouts = {row.layout: row for row in run("redistribute_employees").collect()}
    (expected_totals,) = sql(
        "SELECT count(*), count(DISTINCT [department]), sum(salary) FROM employees"
    )
    assert [row[1:4] for row in layouts.values()] == [expected_totals] * 3
    even, by_department, merged = (
        layouts[name] for name in ("even", "by_department", "merged")
    )
    assert by_department.n_shards <= 4 and by_department.split_departments == 0
    assert even.largest_shard_rows <= even.n_rows / 3
    assert (even.n_shards, merged.n_shards) == ((4, 2) if even.n_rows else (0, 0))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    "schema", [["department", "location"], "department string, location string"]
)
def test_employees_with_location_accepts_custom_departments(
    spark, data_dir, sql, schema
):
    result_df = employees_with_location(spark, data_dir, [("Sales", "Here")], schema)
    expected = sql("SELECT id, 'Here' FROM employees WHERE department = 'Sales'")
    assert_same_rows(result_df.select("id", "location"), expected)
