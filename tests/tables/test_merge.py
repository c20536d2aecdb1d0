from functools import partial
from itertools import count, pairwise
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.session import cached, materialize
from sluice.sources.rows import from_rows
from sluice.tables.key_ranges import key_ranges
from sluice.tables.merge import NEW, match_target_rows, merge
from sluice.tables.table import Table
from tests.effort import measured
from tests.faults import crash_after_renames
from tests.support import assert_same_rows, get_physical_plan

TARGET_SCHEMA = "shop string, item int, part string, amount int"
SOURCE_SCHEMA = f"{TARGET_SCHEMA}, arrival int"
MERGE_KEYS = ["shop", "item"]


def _table(spark, folder, rows, name=None):
    table = Table(spark, str(folder), ["part"], name)
    table.append(from_rows(spark, rows, TARGET_SCHEMA))
    return table


def _rows(shops, items):
    column_values = (shops, items, ["x", "y", None], [1, 2, 3, None])
    return st.lists(
        st.tuples(*map(st.sampled_from, column_values)), min_size=6, max_size=12
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
@settings(max_examples=8)
@given(
    stored=_rows(["a", "A", "", None], [1, 2, None]),
    source=_rows(["a", "b", ""], [1, 2]),
)
def test_merge_matches_reference_upsert_and_is_idempotent(
    spark, tmp_path_factory, monkeypatch, broadcast_bytes, stored, source
):
    monkeypatch.setattr("sluice.tables.merge.MAX_BROADCAST_BYTES", broadcast_bytes)
    latest_by_key = {row[:2]: row for row in source}
    expected = [latest_by_key.get(row[:2], row) for row in stored]
    expected += [
        row
        for key, row in latest_by_key.items()
        if key not in {row[:2] for row in stored}
    ]

    table = _table(spark, tmp_path_factory.mktemp("merge"), stored)
    for _ in range(2):
        source_df = from_rows(
            spark, [(*row, n) for n, row in enumerate(source)], SOURCE_SCHEMA
        )
        merge(table, source_df, MERGE_KEYS, "arrival")
        assert_same_rows(table.read(), expected)


def test_partition_change_moves_row_without_rewriting_other_files(
    spark, tmp_path, table_name
):
    table = _table(
        spark, tmp_path / "t", [("a", 1, "x", 1), ("a", 2, "y", 2)], table_name
    )
    (untouched_file,) = (
        name for name in table.file_names() if name.startswith("part=y")
    )
    assert merge(
        table, from_rows(spark, [("a", 1, "z", None)], TARGET_SCHEMA), MERGE_KEYS
    ) == ["part=z"]
    actual_df = spark.table(table_name).select(*table.schema.names)
    assert_same_rows(actual_df, [("a", 1, "z", None), ("a", 2, "y", 2)])
    assert untouched_file in table.file_names()


def test_merge_preserves_columns_missing_from_source(spark, tmp_path):
    table = _table(spark, tmp_path, [("a", 1, "x", 1), ("a", 2, "x", 2)])
    merge(
        table,
        from_rows(
            spark, [("a", 1, None), ("b", 1, 9)], "shop string, item int, amount int"
        ),
        MERGE_KEYS,
    )
    assert_same_rows(
        table.read(), [("a", 1, "x", None), ("a", 2, "x", 2), ("b", 1, None, 9)]
    )


def test_merge_handles_empty_source_or_target(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["part"]).create(TARGET_SCHEMA)
    for source in ([], [("a", 1, "x", 1)], []):
        merge(table, from_rows(spark, source, TARGET_SCHEMA), MERGE_KEYS)
    assert_same_rows(table.read(), [("a", 1, "x", 1)])


def test_stored_order_column_prevents_late_batch_from_overwriting_newer_data(
    spark, tmp_path
):
    table = _table(spark, tmp_path, [("a", 1, "x", 0)]).create(
        SOURCE_SCHEMA, add_columns=True
    )
    for amount, arrival in [(20, 2), (10, 1)]:
        merge(
            table,
            from_rows(spark, [("a", 1, "x", amount, arrival)], SOURCE_SCHEMA),
            MERGE_KEYS,
            "arrival",
        )
    assert_same_rows(table.read(), [("a", 1, "x", 20, 2)])


def test_merge_rejects_null_source_key(spark, tmp_path):
    table = _table(spark, tmp_path, [])
    with pytest.raises(ValueError, match="null in its key"):
        merge(table, from_rows(spark, [("a", None, "x", 1)], TARGET_SCHEMA), MERGE_KEYS)


def test_merge_rejects_duplicate_source_keys_without_order_column(spark, tmp_path):
    table = _table(spark, tmp_path, [("a", 1, "x", 1)])
    with pytest.raises(ValueError, match="repeats the key"):
        merge(
            table,
            from_rows(spark, [("a", 1, "x", 2), ("a", 1, "x", 3)], TARGET_SCHEMA),
            MERGE_KEYS,
        )
    assert_same_rows(table.read(), [("a", 1, "x", 1)])


def test_small_merge_into_large_table_prunes_files_by_key_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sluice.tables.merge.TARGET_FILE_BYTES", 40_000)
    df = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 AS id", "md5(string(id)) AS code"
    )
    table = Table(spark, str(tmp_path)).create(df.schema)
    merge(table, df, ["id"])
    ranges = sorted(
        key_ranges(table, "id").select("low", "high", "file_path").collect()
    )
    assert len(ranges) > 10 and all(
        prev.high < curr.low for prev, curr in pairwise(ranges)
    )

    pruned_files = {
        tmp_path / entry.file_path: (tmp_path / entry.file_path).read_bytes()
        for entry in ranges[1:-1]
    }
    for file, content in pruned_files.items():
        # Corrupt the file so that the merge fails if it opens it.
        file.write_bytes(bytes(len(content)))
    batch = [(3, "new"), (19_990, "new"), (50_000, "new")]
    merge(table, from_rows(spark, batch, df.schema), ["id"])
    assert all(file.exists() for file in pruned_files)
    for file, content in pruned_files.items():
        file.write_bytes(content)
    assert_same_rows(table.read().filter("code = 'new'"), batch)
    assert table.read().count() == 20_001


@pytest.mark.parametrize("n_files", [4, 5])
def test_merge_stages_files_in_batches_and_commits_once(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr("sluice.tables.merge.FILES_PER_WAVE", 2)
    target = [(shop, n, f"p{n}", 0) for n in range(n_files) for shop in "ab"]
    source = [("a", n, "moved", 1) for n in range(n_files + 1)]
    table = _table(spark, tmp_path, target)
    merge(table, from_rows(spark, source, TARGET_SCHEMA), MERGE_KEYS)
    assert_same_rows(table.read(), source + target[1::2])
    assert table.write_count() == 2


def test_merge_into_large_table_scans_candidate_files_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sluice.tables.merge.FILES_PER_WAVE", 2)
    monkeypatch.setattr("sluice.tables.compaction.FILES_PER_WAVE", 2)
    monkeypatch.setattr("sluice.tables.merge.is_large", lambda _: True)
    target = [(shop, n, f"p{n}", 0) for n in range(5) for shop in "ac"]
    source = [("a", n, "moved", 1) for n in range(3)] + [("b", 4, "new", 1)]
    table = _table(spark, tmp_path, target)
    with patch.object(table, "read", wraps=table.read) as read_spy:
        merge(table, from_rows(spark, source, TARGET_SCHEMA), MERGE_KEYS)
    assert max(len(call.args[0]) for call in read_spy.call_args_list if call.args) == 2
    assert_same_rows(table.read(), source + target[1:6:2] + target[6:])


def test_merge_can_be_retried_after_crash_at_any_rename(spark, tmp_path):
    target = [("a", 1, "x", 1), ("a", 2, "x", 2), ("b", 1, "y", 3)]
    source = [("a", 1, "y", 9)]
    for renames in count():
        table = _table(spark, tmp_path / str(renames), target)
        run_merge = partial(
            merge, table, from_rows(spark, source, TARGET_SCHEMA), MERGE_KEYS
        )
        crashed = crash_after_renames(renames, run_merge)
        run_merge()
        assert_same_rows(table.read(), source + target[1:])
        if not crashed:
            break
    assert renames >= 5


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_skewed_target_key_uses_skew_join(
    spark, tmp_path, monkeypatch, as_if_large, broadcast_bytes
):
    monkeypatch.setattr("sluice.tables.merge.MAX_BROADCAST_BYTES", broadcast_bytes)
    table = Table(spark, str(tmp_path))
    table.append(spark.range(60_000).selectExpr("if(id < 50, id, 0) AS id"))
    source_df = (
        spark.range(40)
        .groupBy((F.col("id") % 20).alias("id"))
        .agg(F.count("*").alias(NEW))
    )
    with cached(source_df) as updates_df:
        pairs_df = next(match_target_rows(table, updates_df, ["id"])).pairs
        pairs_df.toArrow()
        assert "skew=true" in get_physical_plan(pairs_df)


def test_large_merge_rewrites_unchanged_rows_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sluice.tables.merge.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("sluice.tables.merge.TARGET_FILE_BYTES", 2**20)
    columns = (
        "nullif(id div 2, 7) AS id",
        "id % 50 AS part",
        "sha2(string(id), 512) AS code",
    )
    target_df = spark.range(20_000).selectExpr(*columns)
    table = Table(spark, str(tmp_path), ["part"])
    table.append(target_df)
    source_df = spark.range(9_900, 10_100).selectExpr(
        "id", "id % 60 AS part", "'new' AS code"
    )
    with measured(spark) as metrics:
        merge(table, source_df, ["id"])
    assert metrics.shuffled_bytes < 20_000 * 128 / 4
    unchanged_df = target_df.filter("id IS NULL OR id < 9900")
    duplicates_df = source_df.filter("id < 10000")
    assert_same_rows(table.read(), unchanged_df.union(source_df).union(duplicates_df))


def test_large_source_deduplication_shuffles_only_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sluice.tables.merge.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("sluice.tables.merge.TARGET_FILE_BYTES", 2**20)
    code_expr = "array_join(transform(sequence(1, 8), n -> sha2(string(id * 8 + n), 512)), '') AS code"
    df = spark.range(2_000).selectExpr(
        "id % 1950 AS key", code_expr, "if(id > 59, id, NULL) AS n"
    )
    source_df = materialize(df)
    table = Table(spark, str(tmp_path))
    table.append(
        from_rows(
            spark, [(0, "old"), (0, "old"), (None, "old")], "key bigint, code string"
        )
    )
    with measured(spark) as metrics:
        merge(table, source_df, ["key"], "n")
    assert metrics.shuffled_bytes < 1.6 * 2_000 * 1_024
    latest_df = source_df.filter("n IS NOT NULL OR key >= 50").drop("n")
    unchanged_df = from_rows(spark, [(None, "old")], table.schema)
    assert_same_rows(
        table.read(), latest_df.union(latest_df.filter("key = 0")).union(unchanged_df)
    )
