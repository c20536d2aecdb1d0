"""Incremental ingestion of CSV and JSON files with schema drift and corrupt record handling."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluice.functions.names import named
from sluice.session import cached, run_in_parallel
from sluice.sources.csv_lines import CsvFiles, csv_files
from sluice.sources.inference import (
    json_member_names,
    pin_csv_schema,
    profile_csv,
    text_schema,
    widen_json_schema,
    add_missing_fields,
    apply_schema_hints,
)
from sluice.sources.json_lines import parse_json_lines, json_object_or_null
from sluice.sources.landing import (
    ARRIVAL_COLUMN,
    ARRIVAL_TYPE,
    FILE_COLUMN,
    Landing,
    file_name,
    stable_splits,
    with_arrival,
)
from sluice.sources.records import (
    CORRUPT,
    RESCUED_COLUMN,
    TypeMismatchPolicy,
    to_storage_schema,
)
from sluice.sources.rows import as_schema, from_rows
from sluice.sources.schema_store import SchemaStore
from sluice.storage import Location
from sluice.streaming.drift import (
    BadRecordError,
    BadRecords,
    FileRefused,
    NewColumns,
    SchemaRules,
    UnknownColumnsError,
)
from sluice.streaming.files import Transform, stream_files, unchanged
from sluice.streaming.run import Batch, StreamRun, StreamSettings
from sluice.tables.compaction import AutoCompaction
from sluice.tables.table import Table

# [arrival time in microseconds, file name]. It is a list because it is serialized as JSON.
_ArrivalPosition = list[int | str]


class _StopPoint(NamedTuple):
    """The arrival position of the file that stops a batch, and the error to raise."""

    place: _ArrivalPosition
    error: FileRefused


@dataclass(frozen=True)
class Ingest:
    """Loads each landed file into ``table`` exactly once, adding ``file_name`` and ``_arrival`` columns.

    A ``FAIL`` policy stops the stream at the first invalid file in arrival order. Earlier files are
    written, and a restart fails on the same file until the file or the policy is changed.
    Columns and types are inferred from all pending files, so batch size limits do not affect the output.

    Attributes:
        rejects: Quarantine table for corrupt records, with their raw text in ``_corrupt_record``.
        finish: Transform applied to all records before writing, for example to add audit columns.
    """

    landing: Landing
    rules: SchemaRules
    table: Table
    rejects: Table | None = None
    finish: Transform = unchanged
    compaction: AutoCompaction | None = None

    def __post_init__(self) -> None:
        if self.rules.bad_records == BadRecords.SET_ASIDE and self.rejects is None:
            raise ValueError("Setting bad records aside needs a rejects table")

    def start_csv(self, settings: StreamSettings, separator: str = ",") -> StreamRun:
        """Ingest delimited files, parsing each with its own header."""
        return self._start(partial(self._write_csv, separator), settings)

    def start_json(self, settings: StreamSettings) -> StreamRun:
        """Ingest JSON Lines files, detecting schema drift on top-level fields.

        A discovered field is stored as JSON text. With type inference it gets its nested type instead,
        and with ``NewColumns.ADD`` its structs also evolve to include fields that appear later.
        """
        return self._start(self._write_json, settings)

    def pin_csv_schema(self, separator: str = ",") -> StructType:
        """Return the saved schema, inferring it from all landed files if none exists yet."""
        spark, rules = self.table.spark, self.rules
        rules.open(spark)
        return pin_csv_schema(
            spark,
            self.landing,
            rules.folder,
            separator,
            rules.infer_types,
            rules.hints,
            add_hinted=True,
        ).schema

    def read_columns(
        self, header_names: Sequence[str], *extra_cols: Column
    ) -> DataFrame:
        """Select columns by their exact header names, plus ``file_name``. Unknown columns are null."""
        schema = self.rules.open(self.table.spark).schema()
        cols_by_header = dict(
            zip(schema.names, map(named, to_storage_schema(schema).names))
        )
        null_col = F.lit(None).cast("string")
        columns = (
            cols_by_header.get(name, null_col).alias(name) for name in header_names
        )
        return self.table.read().select(*columns, "file_name", *extra_cols)

    def file_report(self, rejection: FileRefused | None = None) -> DataFrame:
        """Report each landed file's ``status`` and ``rows_stored``, given the run's ``rejection``, if any.

        The rejected file takes the error's status, later files are ``waiting``, and the rest are ``loaded``.
        """
        position = F.struct(f"{FILE_COLUMN}.landed_at", f"{FILE_COLUMN}.name").alias(
            "place"
        )
        files_df = self.landing.read(self.table.spark, "binaryFile").select(
            file_name(), position
        )
        status = F.lit("loaded")
        if rejection is not None:
            is_rejected = F.col("file_name") == rejection.file_name
            is_pending = (
                F.col("place")
                > files_df.filter(is_rejected).agg(F.min("place")).scalar()
            )
            status = (
                F.when(is_rejected, rejection.status)
                .when(is_pending, "waiting")
                .otherwise(status)
            )
        counts_df = (
            self.table.read()
            .groupBy("file_name")
            .agg(F.count("*").alias("rows_stored"))
        )
        return (
            files_df.select("file_name", status.alias("status"))
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )

    def _start(
        self,
        write_batch: Callable[[SchemaStore, Batch], _StopPoint | None],
        settings: StreamSettings,
    ) -> StreamRun:
        spark = self.table.spark
        store = self.rules.open(spark)
        self._create_tables(store.schema())

        def write_pending_files(batch: Batch) -> None:
            """Write a batch. On rejection, checkpoint its pending files so that a retry reads only those."""
            session = batch.rows.sparkSession
            manifest_dir = Location(
                spark, f"{settings.checkpoint}/stops/{batch.number}"
            )
            manifests = [
                entry
                for entry in manifest_dir.children()
                if entry.name.endswith(".json")
            ]
            if manifests:
                pending_names = json.loads(manifests[-1].read_text())
                batch = batch.with_rows(
                    self.landing.read(session, "text", names=pending_names)
                )
            with stable_splits(session):
                stop_point = write_batch(store, batch)
            if stop_point is not None:
                pending_df = (
                    with_arrival(batch.rows)
                    .filter(~_lands_before(stop_point.place))
                    .select(file_name())
                )
                pending_names = [name for (name,) in pending_df.distinct().collect()]
                (manifest_dir / f"{len(manifests):06d}.json").write_text(
                    json.dumps(pending_names)
                )
                raise stop_point.error

        return stream_files(spark, self.landing, "text", write_pending_files, settings)

    def _write_csv(
        self, separator: str, store: SchemaStore, batch: Batch
    ) -> _StopPoint | None:
        with csv_files(batch.rows, separator) as files:
            if not files.headers:
                return None
            schema, stop_points = self._csv_schema(store, files, batch, separator), []
            if self.rules.new_columns == NewColumns.FAIL:
                stop_points = [
                    _StopPoint(
                        [header.landed_micros, header.file_name],
                        UnknownColumnsError(header.file_name, new_cols),
                    )
                    for header in files.headers
                    if (new_cols := header.beyond(schema.names))
                ]
            return self._store(
                files.records(schema, self.rules.misfit_rule), batch, stop_points
            )

    def _csv_schema(
        self, store: SchemaStore, files: CsvFiles, batch: Batch, separator: str
    ) -> StructType:
        """Resolve the schema before writing rows, saving a version for each header allowed to add columns."""
        schema, inferred_types, policy = store.schema(), {}, self.rules.new_columns
        if policy == NewColumns.ADD:
            headers_to_merge = files.headers
        elif policy == NewColumns.FAIL and not schema.names:
            headers_to_merge = [header for header in files.headers if header.names][:1]
        else:
            return self.pin_csv_schema(separator)
        if self.rules.infer_types and any(
            header.beyond(schema.names) for header in headers_to_merge
        ):
            with csv_files(self._from_batch_on(batch), separator) as pending_files:
                inferred_types = {
                    column.name: column.data_type
                    for column in profile_csv(pending_files)
                }
        for header in headers_to_merge:
            if new_cols := header.beyond(schema.names):
                fields = [
                    StructField(name, inferred_types.get(name, StringType()))
                    for name in new_cols
                ]
                schema = StructType(
                    [*schema, *apply_schema_hints(StructType(fields), self.rules.hints)]
                )
                store.save(schema, file_name=header.file_name)
        return schema

    def _write_json(self, store: SchemaStore, batch: Batch) -> _StopPoint | None:
        lines_df = with_arrival(batch.rows).select(
            "value", f"{ARRIVAL_COLUMN}.file_name", ARRIVAL_COLUMN
        )
        schema = self._json_schema(store, batch)
        stop_points = []
        if self.rules.new_columns == NewColumns.FAIL:
            json_keys = F.json_object_keys(json_object_or_null(F.col("value")))
            new_cols = F.array_except(
                json_keys, F.lit(schema.names).cast("array<string>")
            )
            stop_points = _find_first_violation(
                lines_df, F.when(F.size(new_cols) > 0, new_cols), UnknownColumnsError
            )
        return self._store(
            parse_json_lines(lines_df, schema, misfits=self.rules.misfit_rule),
            batch,
            stop_points,
        )

    def _json_schema(self, store: SchemaStore, batch: Batch) -> StructType:
        """Resolve the schema before writing rows, saving a version if the batch adds allowed columns."""
        schema, rules = store.schema(), self.rules

        def evolve_schema(lines_df: DataFrame) -> StructType:
            if rules.infer_types:
                return widen_json_schema(schema, lines_df, rules.hints)
            return add_missing_fields(
                schema,
                apply_schema_hints(
                    text_schema(json_member_names(lines_df)), rules.hints
                ),
            )

        can_evolve = not schema.names or rules.new_columns == NewColumns.ADD
        if not can_evolve or (evolved_schema := evolve_schema(batch.rows)) == schema:
            return schema
        if rules.infer_types or not schema.names:
            evolved_schema = evolve_schema(self._from_batch_on(batch))
        return store.save(evolved_schema).schema

    def _from_batch_on(self, batch: Batch) -> DataFrame:
        """Read the lines of this batch's files and of all files pending after them."""
        landed_at = F.col(FILE_COLUMN)["landed_at"]
        (earliest_micros,) = batch.rows.agg(F.unix_micros(F.min(landed_at))).first()
        lines_df = self.landing.read(batch.rows.sparkSession, "text")
        return lines_df.filter(landed_at >= F.timestamp_micros(F.lit(earliest_micros)))

    def _store(
        self, records_df: DataFrame, batch: Batch, stop_points: list[_StopPoint]
    ) -> _StopPoint | None:
        """Write the records from files before the earliest stop point, and return that stop point, if any."""
        policy = self.rules.bad_records
        is_corrupt = F.isnotnull(CORRUPT)
        records_df = self.finish(records_df)
        with (
            cached(records_df)
            if policy in (BadRecords.SET_ASIDE, BadRecords.FAIL)
            else nullcontext()
        ):
            if policy == BadRecords.FAIL:
                stop_points = [
                    *stop_points,
                    *_find_first_violation(records_df, F.col(CORRUPT), BadRecordError),
                ]
            stop_point = min(
                stop_points, key=lambda candidate: candidate.place, default=None
            )
            outputs = [(self.table, self._for_table(records_df))]
            if policy == BadRecords.SET_ASIDE:
                outputs.append((self.rejects, records_df.filter(is_corrupt)))
            end = stop_point and stop_point.place
            write_tasks = [
                partial(self._append, *output, batch.write_id, end)
                for output in outputs
            ]
            run_in_parallel(records_df.sparkSession, write_tasks)
            batch.count(
                records_df, (~is_corrupt | F.lit(policy == BadRecords.FLAG)).cast("int")
            )
        return stop_point

    def _for_table(self, records_df: DataFrame) -> DataFrame:
        if self.rules.bad_records == BadRecords.FLAG:
            return records_df.withColumn("is_corrupt", F.isnotnull(CORRUPT))
        return records_df.filter(F.isnull(CORRUPT)).drop(CORRUPT)

    def _append(
        self, table: Table, df: DataFrame, write_id: str, end: _ArrivalPosition | None
    ) -> None:
        """Append rows from files before ``end``, skipping those committed by earlier attempts of this batch."""
        # Each part's commit metadata records its end position; None means it covered the rest of the batch.
        part, start = 0, []
        while (
            start is not None
            and (metadata := table.written(f"{write_id}.{part}")) is not None
        ):
            part, start = part + 1, metadata["end"]
        folders = None
        if start is not None and (end is None or start < end):
            df = df.filter(~_lands_before(start)) if start else df
            df = df.filter(_lands_before(end)) if end else df
            folders = table.append(df, f"{write_id}.{part}", add_columns=True, end=end)
        if self.compaction is not None:
            self.compaction.after_write(table, folders)

    def _create_tables(self, schema: StructType) -> None:
        """Create the output tables so that they are readable before the first file arrives."""
        rescued_ddl = (
            f"{RESCUED_COLUMN} string,"
            if self.rules.misfit_rule is TypeMismatchPolicy.RESCUE
            else ""
        )
        metadata_schema = as_schema(
            f"{rescued_ddl} file_name string, {ARRIVAL_COLUMN} {ARRIVAL_TYPE}, {CORRUPT} string"
        )
        record_schema = StructType([*to_storage_schema(schema), *metadata_schema])
        empty_df = self.finish(from_rows(self.table.spark, [], record_schema))
        self.table.create(self._for_table(empty_df).schema)
        if self.rejects is not None:
            self.rejects.create(empty_df.schema)


def _find_first_violation(
    df: DataFrame, violation: Column, make_error: Callable[..., FileRefused]
) -> list[_StopPoint]:
    """Return a stop point for the first row in arrival order with a non-null ``violation``, if any."""
    arrival = F.col(ARRIVAL_COLUMN)
    violations_df = df.select(ARRIVAL_COLUMN, violation.alias("offence")).filter(
        F.isnotnull("offence")
    )
    earliest_df = violations_df.orderBy(ARRIVAL_COLUMN).limit(1)
    details_df = earliest_df.select(
        F.unix_micros(arrival["landed_at"]), arrival["file_name"], "offence"
    )
    return [
        _StopPoint([micros, name], make_error(name, detail))
        for micros, name, detail in details_df.collect()
    ]


def _lands_before(position: _ArrivalPosition) -> Column:
    cutoff_micros, cutoff_name = position
    landed_micros = F.unix_micros(F.col(ARRIVAL_COLUMN)["landed_at"])
    name = F.col(ARRIVAL_COLUMN)["file_name"]
    return (landed_micros < cutoff_micros) | (
        (landed_micros == cutoff_micros) & (name < cutoff_name)
    )
