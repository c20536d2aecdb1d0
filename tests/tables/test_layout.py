import math
from collections import Counter
from functools import partial

import pytest

from sluice.tables import compaction
from sluice.tables.clustering import cluster, write_clustered
from sluice.tables.compaction import AutoCompaction, compact
from sluice.tables.layout import write_balanced_files
from sluice.tables.table import FILE_URL_COLUMN, Table
from tests.effort import measured
from tests.faults import crash_after_renames
from tests.support import assert_same_rows, mean_scan_fraction, collect_sorted_rows


def _count_files_per_folder(table):
    return Counter(name.rpartition("/")[0] for name in table.file_names())


@pytest.fixture
def fragmented(spark, tmp_path):
    """Create a table with one large and two small partitions of six files each, plus a single-file one."""
    table = Table(spark, str(tmp_path), ["part"])
    partition_expr = "CASE WHEN id = 0 THEN 'tidy' WHEN id % 100 = 1 THEN 'a/b' WHEN id % 100 > 2 THEN 'large' END"
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "md5(string(id)) AS code", f"{partition_expr} AS part"
    )
    table.commit(table.stage(table.conform(df)))
    return table


def test_skewed_table_is_written_to_few_balanced_files(spark, tmp_path):
    partition_expr = "CASE WHEN id < 7000 THEN 'hot' WHEN id < 8000 THEN 'full' WHEN id < 8005 THEN '' END"
    df = spark.range(9001).selectExpr("id", f"{partition_expr} AS part")
    table = Table(spark, str(tmp_path), ["part"])
    for _ in ("write", "overwrite"):
        write_balanced_files(table, df, max_rows_per_file=1000)
    file_stats = (
        table.read(with_url=True).groupBy("part", FILE_URL_COLUMN).count().collect()
    )
    for partition_value, n_rows in {"hot": 7000, "full": 1000, None: 1001}.items():
        sizes = [size for part, _, size in file_stats if part == partition_value]
        assert (
            sum(sizes) == n_rows
            and max(sizes) <= 1000
            and min(sizes) > max(sizes) * 0.7
        )
        assert len(sizes) <= math.ceil(n_rows / 1000) + 1


@pytest.mark.parametrize("n_rows", [0, 12])
def test_small_partitions_get_one_file_each(spark, tmp_path, n_rows):
    table = Table(spark, str(tmp_path), ["part"])
    write_balanced_files(
        table,
        spark.range(n_rows).selectExpr("id", "id % 4 AS part"),
        max_rows_per_file=3,
    )
    assert _count_files_per_folder(table) == {
        f"part={n}": 1 for n in range(n_rows // 3)
    }
    assert table.read().count() == n_rows


def test_compaction_reaches_target_size_and_skips_compacted_partitions(
    fragmented, monkeypatch
):
    monkeypatch.setattr(compaction, "FILES_PER_WAVE", 10)
    expected = collect_sorted_rows(fragmented.read())
    sizes_before = dict(fragmented.files().drop("modified_at").collect())
    large_bytes = sum(size for name, size in sizes_before.items() if "large" in name)

    assert len(compact(fragmented, target_bytes=int(large_bytes / 2.5))) == 3

    assert sorted(_count_files_per_folder(fragmented).values()) == [1, 1, 1, 3]
    assert [name for name in fragmented.file_names() if name in sizes_before] == [
        name for name in sizes_before if "tidy" in name
    ]
    assert_same_rows(fragmented.read(), expected)
    assert compact(fragmented, target_bytes=int(large_bytes / 2.5)) == []


def test_unpartitioned_table_is_compacted_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "FILES_PER_WAVE", 4)
    table = Table(spark, str(tmp_path))
    table.append(spark.range(0, 100, numPartitions=10))
    assert [group.n_files for group in compact(table)] == [4, 4, 2]
    assert_same_rows(table.read(), spark.range(100))


def test_auto_compaction_checks_only_written_partitions(fragmented):
    folders = fragmented.append(fragmented.read().filter("id IN (0, 1)"))
    AutoCompaction(max_small_files=3).after_write(fragmented, folders)
    file_counts = _count_files_per_folder(fragmented)
    assert (
        file_counts["part=a%2Fb"],
        file_counts["part=tidy"],
        file_counts["part=large"],
    ) == (1, 2, 6)


@pytest.mark.parametrize("job", [compact, partial(cluster, columns=["id", "code"])])
@pytest.mark.parametrize("renames", [0, 9, 21])
def test_interrupted_rewrite_can_be_retried(fragmented, job, renames):
    expected = collect_sorted_rows(fragmented.read())
    assert crash_after_renames(renames, partial(job, fragmented))
    job(fragmented)
    assert_same_rows(fragmented.read(), expected)
    assert set(_count_files_per_folder(fragmented).values()) == {1}


def test_clustering_splits_only_large_partitions_and_is_incremental(fragmented):
    expected = collect_sorted_rows(fragmented.read())
    run_clustering = partial(cluster, fragmented, ["id", "code"], 40_000)
    assert len(run_clustering()) == 4
    file_counts = _count_files_per_folder(fragmented)
    assert file_counts.pop("part=large") > 20 and set(file_counts.values()) == {1}
    assert_same_rows(fragmented.read(), expected)
    large_df = fragmented.read(with_url=True).filter("part = 'large'")
    assert all(
        mean_scan_fraction(large_df, FILE_URL_COLUMN, column) < 0.5
        for column in ("id", "code")
    )

    assert run_clustering() == []
    fragmented.append(fragmented.read().filter("id = 1"))
    assert [(group.folder, group.n_files) for group in run_clustering()] == [
        ("part=a%2Fb", 2)
    ]


@pytest.mark.parametrize(
    "customer",
    [
        "pmod(hash(id), 5000)",
        "id div 3",
        "if(id % 3 = 0, 2500, pmod(hash(id), 5000))",
        "if(id % 3 = 0, NULL, if(id % 3 = 1, 9999, pmod(hash(id), 60)))",
    ],
)
@pytest.mark.parametrize("order", ["id", "if(id % 3 = 0, 15000, id)"])
def test_lookups_on_either_clustered_column_skip_half_the_rows(
    spark, tmp_path, customer, order
):
    df = spark.range(20_000).selectExpr(
        f"concat('O', {order}) AS o", f"{customer} AS c", "id"
    )
    table = Table(spark, str(tmp_path))
    write_clustered(table, df, ["o", "c"], max_files=32)
    assert len(table.file_names()) <= 32 and table.read().count() == 20_000
    for column in ("o", "c"):
        assert (
            mean_scan_fraction(table.read(with_url=True), FILE_URL_COLUMN, column)
            <= 0.5
        )


def test_large_partition_is_compacted_without_shuffling_rows(spark, fragmented):
    expected = collect_sorted_rows(fragmented.read())
    with measured(spark) as metrics:
        compact(fragmented, target_bytes=4 * 2**20)
    assert 0 < metrics.shuffled_rows < 1_000
    assert set(_count_files_per_folder(fragmented).values()) == {1}
    assert_same_rows(fragmented.read(), expected)


@pytest.mark.parametrize("renames", [0, 2, 8])
def test_interrupted_compaction_into_multiple_files_can_be_retried(
    spark, fragmented, renames
):
    expected = collect_sorted_rows(fragmented.read())
    job = partial(compact, fragmented, target_bytes=450_000)
    with measured(spark) as metrics:
        assert crash_after_renames(renames, job)
        job()
    assert metrics.shuffled_rows < 1_000
    assert sorted(_count_files_per_folder(fragmented).values()) == [1, 1, 1, 3]
    assert_same_rows(fragmented.read(), expected)


def test_auto_compaction_does_not_shuffle_partitions(spark, fragmented):
    with measured(spark) as metrics:
        AutoCompaction(max_small_files=3, small_bytes=2**19).after_write(
            fragmented, None
        )
    assert (
        metrics.shuffled_rows < 1_000
        and max(_count_files_per_folder(fragmented).values()) <= 3
    )
    assert_same_rows(fragmented.read().select("id"), spark.range(30_000))


def test_clustering_sorts_large_file_in_chunks_and_concatenates_them(
    spark, fragmented, monkeypatch
):
    monkeypatch.setattr("sluice.tables.clustering.SORTED_BYTES_PER_TASK", 100_000)
    expected = collect_sorted_rows(fragmented.read())
    original_stage = fragmented.stage
    rows_per_task = []

    def spy_stage(*args, **kwargs):
        staged = original_stage(*args, **kwargs)
        row_counts_df = (
            spark.read.parquet(staged.path).groupBy("_metadata.file_name").count()
        )
        rows_per_task.extend(n_rows for _, n_rows in row_counts_df.collect())
        return staged

    monkeypatch.setattr(fragmented, "stage", spy_stage)
    run_clustering = partial(cluster, fragmented, ["id", "code"], 450_000)
    assert len(run_clustering()) == 4 and max(rows_per_task) < 5_000
    assert sorted(_count_files_per_folder(fragmented).values()) == [1, 1, 1, 3]
    assert_same_rows(fragmented.read(), expected)
    assert run_clustering() == []
