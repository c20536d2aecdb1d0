from dataclasses import replace

from pyspark.sql import functions as F

from sluice.sources.landing import Landing
from sluice.streaming.files import ingest_files
from sluice.streaming.monitor import read_active_stream_batches
from sluice.streaming.run import every
from sluice.tables.table import Table
from tests.support import assert_same_rows, land


def test_report_spans_restarts_and_includes_only_active_streams(
    spark, tmp_path, inbox, stream_settings
):
    log_folder = str(tmp_path / "log")
    table = Table(spark, str(tmp_path / "t"))
    settings = replace(stream_settings, name="lines", log_folder=log_folder)
    land(inbox, "a", ["one", "two"])
    land(inbox, "b", ["three"])
    ingest_files(Landing(str(inbox)), "text", table, settings).finish()
    assert read_active_stream_batches(spark, log_folder).isEmpty()

    land(inbox, "c", ["four"], second=1)
    settings = replace(settings, schedule=every("1 second"))
    with ingest_files(Landing(str(inbox)), "text", table, settings) as run:
        run.catch_up()
        report_df = read_active_stream_batches(spark, log_folder)
    actual_df = report_df.select(
        "stream_name",
        "stream_id",
        "batch_no",
        "n_files",
        "n_input_rows",
        "n_output_rows",
    )
    assert_same_rows(
        actual_df,
        [("lines", run.query.id, 0, 2, 3, 3), ("lines", run.query.id, 1, 1, 1, 1)],
    )


def test_logged_batch_is_parsed_once_and_counts_blank_files(
    spark, tmp_path, inbox, stream_settings
):
    n_parsed = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def length(text):
        n_parsed.add(1)
        return len(text)

    def parse(lines_df):
        return (
            lines_df.filter("value <> ''")
            .select(length.asNondeterministic()("value").alias("n"))
            .dropna()
        )

    log_folder = str(tmp_path / "log")
    table = Table(spark, str(tmp_path / "t"))
    settings = replace(
        stream_settings, schedule=every("1 second"), log_folder=log_folder
    )
    land(inbox, "a", ["one", "two", "three"])
    land(inbox, "b", [""])
    with ingest_files(
        Landing(str(inbox)), "text", table, settings, transform=parse
    ) as run:
        run.catch_up()
        report_df = read_active_stream_batches(spark, log_folder)
    assert_same_rows(
        report_df.select("n_files", "n_input_rows", "n_output_rows"), [(2, 3, 3)]
    )
    assert_same_rows(table.read(), [(3,), (3,), (5,)])
    assert n_parsed.value == 3
