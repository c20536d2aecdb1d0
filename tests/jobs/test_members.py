from pyspark.sql import functions as F

from sluice.jobs.members import MemberMedallion, summarize_rescued_data
from sluice.session import scoped_settings
from sluice.tables.compaction import compact
from tests.effort import measured
from tests.support import assert_same_rows, land

HEADER = "id,name,age,created_date,balance"


def test_refresh_applies_latest_record_per_member(spark, tmp_path, inbox):
    medallion = MemberMedallion(spark, str(tmp_path / "members"))
    tables = (medallion.bronze, medallion.rejects, medallion.silver, medallion.gold)
    medallion.refresh(str(inbox))
    assert medallion.gold.read().count() == 0

    # Synthetic test data, including the malformed records.
    first_batch = [
        "1,Ann,30,2020-01-05,1.5",
        "2,Bo,old,2020-02-01,2",
        ",No id,9,2020-02-01,9",
        "3,short",
    ]
    land(inbox, "z.csv", [HEADER, *first_batch])
    medallion.refresh(str(inbox))
    assert_same_rows(
        medallion.gold.read(), [("2020-01", 1, 30.0, 1.5), ("2020-02", 1, None, 2.0)]
    )

    second_batch = [
        "id,created_date,age,email",
        "1,2020-03-01,31,",
        "1,2020-02-09,n/a,ann@mail.example",
    ]
    land(inbox, "a.csv", second_batch, second=1)
    land(inbox, "b.csv.tmp", [HEADER, "4,Unfinished,1,2020-01-01,1"], second=2)
    medallion.refresh(str(inbox))
    assert_same_rows(medallion.gold.read(), [("2020-02", 2, None, 2.0)])
    assert [table.read().count() for table in tables] == [5, 1, 2, 1]

    write_counts = [table.write_count() for table in tables]
    medallion.refresh(str(inbox))
    assert [table.write_count() for table in tables] == write_counts

    assert_same_rows(
        summarize_rescued_data(medallion.bronze.read(), HEADER.split(",")),
        [
            ("age", "bad_value", 2, 2, 2, "z.csv", "n/a", "old"),
            (
                "email",
                "unknown_column",
                1,
                1,
                1,
                "a.csv",
                "ann@mail.example",
                "ann@mail.example",
            ),
        ],
    )


def test_gold_refresh_reads_only_new_files_of_large_silver_table(
    spark, tmp_path, inbox, monkeypatch
):
    monkeypatch.setattr("sluice.tables.merge.TARGET_FILE_BYTES", 1_500)
    medallion = MemberMedallion(spark, str(tmp_path / "members"))
    months = {n: "2019-12" if n == 0 else "2020-01" for n in range(600)}
    land(
        inbox,
        "a.csv",
        [HEADER, *(f"{n},Member {n},30,{month}-05,1" for n, month in months.items())],
    )
    medallion.refresh(str(inbox))
    assert_same_rows(
        medallion.gold.read(),
        [("2019-12", 1, 30.0, 1.0), ("2020-01", 599, 30.0, 599.0)],
    )

    files_before = medallion.silver.file_names()
    land(inbox, "b.csv", [HEADER, "0,Moved,,,2.5", "1,Older,629,2020-01-05,"], second=1)
    medallion.refresh_bronze(str(inbox), compaction=None)
    medallion.refresh_silver()
    unchanged_files = set(files_before) & set(medallion.silver.file_names())
    assert len(unchanged_files) == len(files_before) - 1 > 2
    # Overwrite the unchanged files with zeros so that any attempt to read them fails.
    for file in (tmp_path / "members" / "silver" / name for name in unchanged_files):
        file.write_bytes(bytes(file.stat().st_size))
    medallion.refresh_gold()
    assert_same_rows(
        medallion.gold.read(), [("2020-01", 599, 31.0, 598.0), (None, 1, None, 2.5)]
    )


def test_compaction_preserves_rescued_data_without_shuffling_records(
    spark, tmp_path, inbox
):
    # Synthetic test data, including the non-numeric ages.
    for i in range(3):
        land(
            inbox,
            f"{i}.csv",
            [HEADER, *(f"{n},Member,x{i},2020-01-05,1" for n in range(400))],
            i,
        )
    medallion = MemberMedallion(spark, str(tmp_path / "members"))
    medallion.refresh_bronze(str(inbox), max_files=1)
    with measured(spark) as metrics:
        compact(medallion.bronze, target_bytes=2**18)
    assert metrics.shuffled_rows < 100 and len(medallion.bronze.file_names()) == 1
    report_df = summarize_rescued_data(medallion.bronze.read(), HEADER.split(","))
    assert_same_rows(
        report_df, [("age", "bad_value", 1_200, 3, 3, "0.csv", "x0", "x2")]
    )


def test_rescued_data_report_reads_compacted_file_in_parallel(
    spark, tmp_path, inbox, monkeypatch
):
    monkeypatch.setattr(
        "sluice.tables.table._JOINED_ROW_GROUP_BYTES", 2**14, raising=False
    )
    # Synthetic test data, including the non-numeric ages.
    for i in range(2):
        records = (f"{n},Member,x{i}-{n:04},2020-01-05,1" for n in range(2_000))
        land(inbox, f"{i}.csv", [HEADER, *records], i)
    medallion = MemberMedallion(spark, str(tmp_path / "members"))
    medallion.refresh_bronze(str(inbox), max_files=1)
    compact(medallion.bronze, target_bytes=2**20)
    assert len(medallion.bronze.file_names()) == 1
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        partition_counts = (
            medallion.bronze.read().groupBy(F.spark_partition_id()).count().collect()
        )
        assert max(row["count"] for row in partition_counts) < 2_000
        report_df = summarize_rescued_data(medallion.bronze.read(), HEADER.split(","))
        assert_same_rows(
            report_df,
            [("age", "bad_value", 4_000, 4_000, 2, "0.csv", "x0-0000", "x1-1999")],
        )
