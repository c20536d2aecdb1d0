"""Run the library's jobs and ready-made queries from a shell, a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from sluice.jobs.members import MemberMedallion
from sluice.jobs.order_load import BACKLOG_FILES_PER_BATCH, run_order_load
from sluice.jobs.upkeep import run_maintenance
from sluice.plans import all_queries
from sluice.sources.landing import Landing
from sluice.sources.synthetic import sample_orders
from sluice.streaming.drift import BadRecords, FileRefused, NewColumns, SchemaRules
from sluice.streaming.ingest import Ingest
from sluice.streaming.promotion import promote_rescued
from sluice.streaming.run import AVAILABLE_NOW, StreamSettings, every, stream_status
from sluice.tables.compaction import AutoCompaction
from sluice.tables.conform import SchemaMismatch
from sluice.tables.retention import DEFAULT_RETENTION
from sluice.tables.table import Table


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    try:
        options.command(options)
    except (FileRefused, FileNotFoundError, SchemaMismatch) as error:
        raise SystemExit(f"sluice: {error}") from None


def _load_orders(options: argparse.Namespace) -> None:
    """Load new JSON order files into the order-line and quarantine tables, then tidy them."""
    places = (options.landing, options.tables, options.checkpoint, options.table_name)
    report = run_order_load(
        _get_spark_session(), *places, options.max_files, options.upkeep
    )
    report.stream_status.show(truncate=False)
    report.row_counts().show(truncate=False)


def _load_members(options: argparse.Namespace) -> None:
    """Refresh the bronze, silver and gold member tables from new CSV uploads."""
    layers = MemberMedallion(_get_spark_session(), options.tables)
    layers.refresh(options.landing)
    layers.gold.read().orderBy("created_month").show(truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    """Load new CSV or JSON files of any schema into a table."""
    spark = _get_spark_session()
    policies = (
        options.new_columns,
        options.bad_records,
        options.infer_types,
        options.hints,
    )
    ingest = Ingest(
        Landing(
            options.landing,
            options.pattern,
            options.max_files,
            include_existing=options.existing,
        ),
        SchemaRules(f"{options.state}/schemas", options.schema, *policies),
        Table(spark, options.table, name=options.table_name),
        Table(spark, f"{options.state}/rejects"),
        compaction=AutoCompaction(),
    )
    schedule = every(options.every) if options.every else AVAILABLE_NOW
    settings = StreamSettings(f"{options.state}/checkpoint", schedule, name="ingest")
    is_csv = options.format == "csv"
    run = (
        ingest.start_csv(settings, options.separator)
        if is_csv
        else ingest.start_json(settings)
    )
    stream_status(spark, [run.wait().query]).show(truncate=False)


def _promote(options: argparse.Namespace) -> None:
    """Add or widen columns of an ingested CSV table, and fill them from its rescue column."""
    table = Table(_get_spark_session(), options.table, name=options.table_name)
    promote_rescued(table, SchemaRules(f"{options.state}/schemas"), options.columns)


def _upkeep(options: argparse.Namespace) -> None:
    """Compact or cluster a table, refresh its statistics, and list its expired files."""
    table = Table(_get_spark_session(), options.table, name=options.table_name)
    report = run_maintenance(
        table, options.cluster_by, retention=timedelta(hours=options.retain_hours)
    )
    if options.expired_list:
        report.expired_files.write.csv(options.expired_list, header=True)
    print(
        f"{len(report.rewritten)} partitions rewritten, {report.expired_files.count()} files expired"
    )


def _sample_orders(options: argparse.Namespace) -> None:
    """Add made-up JSON orders to a landing folder."""
    sample_orders(_get_spark_session(), options.count, options.seed).write.mode(
        "append"
    ).json(options.landing)


def _queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {_summary(query)}")


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query; show its first rows, or save all of them as Parquet."""
    result = all_queries()[options.name](_get_spark_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[argparse.Namespace], None], **folders: str
    ) -> Callable[..., object]:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=_summary(run), description=_summary(run)
        )
        subparser.set_defaults(command=run)
        for option, meaning in folders.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=meaning
            )
        return subparser.add_argument

    landing = "where files land"
    tables = "where the tables are kept"
    max_files = {
        "type": int,
        "default": BACKLOG_FILES_PER_BATCH,
        "help": "the most files per batch",
    }

    option = command(
        _load_orders,
        landing=landing,
        tables=tables,
        checkpoint="where progress is kept",
    )
    option("--table-name", required=True, help="catalog name of the merged order lines")
    option("--max-files", **max_files)
    option(
        "--no-upkeep",
        dest="upkeep",
        action="store_false",
        help="leave the merged table as it is",
    )

    command(_load_members, landing=landing, tables=tables)

    state = "where the checkpoint, saved schemas and rejected records are kept"
    option = command(_ingest, landing=landing, table="the table to load", state=state)
    option("--format", choices=("csv", "json"), required=True)
    option("--table-name", help="catalog name of the table")
    option("--pattern", help="a glob that file names must match")
    option("--separator", default=",")
    option(
        "--schema", help="DDL of the first schema; by default the first files supply it"
    )
    option("--hints", help="DDL that forces the types of some columns")
    option(
        "--infer-types",
        action="store_true",
        help="type discovered columns by their values",
    )
    option(
        "--new-columns",
        type=NewColumns,
        choices=list(NewColumns),
        default=NewColumns.IGNORE,
    )
    option(
        "--bad-records",
        type=BadRecords,
        choices=list(BadRecords),
        default=BadRecords.SET_ASIDE,
    )
    option(
        "--skip-existing",
        dest="existing",
        action="store_false",
        help="only take files that land later",
    )
    option("--max-files", **max_files)
    option(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every "30 seconds" or so',
    )

    option = command(
        _promote, table="the table to change", state="the state folder of its ingest"
    )
    option("--table-name", help="catalog name of the table")
    option("--columns", required=True, help="DDL of the new and the widened columns")

    option = command(_upkeep, table="the table to tidy")
    option("--table-name", help="catalog name under which statistics are kept")
    option("--cluster-by", nargs="+", default=(), metavar="COLUMN")
    option("--retain-hours", type=float, default=DEFAULT_RETENTION / timedelta(hours=1))
    option(
        "--expired-list",
        metavar="FOLDER",
        help="a new folder for the list of expired files",
    )

    option = command(_sample_orders, landing=landing)
    option("--count", type=int, default=1000)
    option("--seed", type=int, default=0)

    command(_queries)
    option = command(_query, data="where the datasets are kept")
    option("name", choices=sorted(all_queries()), metavar="NAME")
    option("--output", metavar="FOLDER", help="a new folder for the result")
    return parser


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_spark_session() -> SparkSession:
    """The running session, or one with the master and settings that spark-submit was given."""
    builder = SparkSession.builder.appName("sluice").config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()
