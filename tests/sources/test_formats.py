from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from sluice.session import scoped_settings
from sluice.sources.formats import read_folder, write_folder
from sluice.sources.rows import from_rows
from tests.support import assert_same_rows, utc

FORMATS = ["csv", "json", "parquet", "orc", "avro"]


@pytest.mark.parametrize("file_format", FORMATS)
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    alphabet = [",", '"', "\\", " ", "\t", "\n", "\r", "#", "'", "0", "𠮷"]
    texts = ["".join(chars) for n in range(4) for chars in product(alphabet, repeat=n)]
    texts += [None, "null", "\\N", "x" * 100_000]
    timestamp = utc(2025, 3, 10, 1, 2, 3, 456_789)
    df = from_rows(
        spark,
        [(None, None, None), *((text, timestamp, text) for text in texts)],
        "first string, at timestamp, last string",
    )
    write_folder(df, str(tmp_path), file_format)
    assert_same_rows(
        read_folder(spark, str(tmp_path), file_format, df.schema, line_feeds=True), df
    )


def test_csv_is_splittable_unless_multiline(spark, tmp_path):
    write_folder(spark.range(5000).coalesce(1), str(tmp_path), "csv")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        for multiline in (False, True):
            df = read_folder(spark, str(tmp_path), "csv", "id bigint", multiline)
            assert (
                df.select(F.spark_partition_id()).distinct().count() == 1
            ) == multiline
            assert df.count() == 5000


def test_write_overwrites_previous_output_and_preserves_special_partition_values(
    spark, tmp_path
):
    partition_values = ["007", "a/b", "it's", "a b=c%20", "Å", "å", None]
    output_dir = str(tmp_path / "[out]*")
    schema = "n int, part string"
    write_folder(
        from_rows(spark, [(0, "old")], schema), output_dir, partition_by=["part"]
    )
    write_folder(
        from_rows(spark, enumerate([*partition_values, ""]), schema),
        output_dir,
        partition_by=["part"],
    )
    assert_same_rows(
        read_folder(spark, output_dir, schema=schema),
        enumerate([*partition_values, None]),
    )


@pytest.mark.parametrize(
    ("file_format", "types"),
    [("csv", ["int", "date", "double"]), ("json", ["bigint", "string", "double"])],
)
def test_text_formats_infer_types_without_a_schema(spark, tmp_path, file_format, types):
    df = from_rows(spark, [(1, date(2025, 3, 1), 0.5)], ["a", "b", "c"])
    assert df.dtypes == [("a", "bigint"), ("b", "date"), ("c", "double")]
    write_folder(df, str(tmp_path), file_format)
    assert read_folder(spark, str(tmp_path), file_format).dtypes == list(
        zip("abc", types)
    )
