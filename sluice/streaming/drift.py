"""Policies and errors for handling schema drift and corrupt records during ingestion."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sluice.sources.inference import add_missing_fields, apply_schema_hints
from sluice.sources.records import TypeMismatchPolicy
from sluice.sources.rows import as_schema
from sluice.sources.schema_store import SchemaStore
from sluice.streaming.run import StreamRun


class NewColumns(StrEnum):
    """How to handle a column that is not in the saved schema."""

    IGNORE = "ignore"
    ADD = "add"
    RESCUE = "rescue"
    FAIL = "fail"


class BadRecords(StrEnum):
    """How to handle a corrupt record."""

    SET_ASIDE = "set-aside"
    FLAG = "flag"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class SchemaRules:
    """Schema location, initial schema and schema evolution policies for an ingest.

    Attributes:
        folder: Directory of schema versions. A saved version takes precedence over ``declared``.
        declared: The initial schema. If omitted, it is inferred from all files pending at startup.
            With ``NewColumns.FAIL``, delimited files are validated against the first header instead.
        infer_types: Whether to infer the types of discovered columns or read them as strings.
        hints: DDL that overrides the types of specific columns, such as ``"id bigint"``.
        misfits: How to handle type mismatches. By default the value is rescued if new columns are
            rescued; otherwise its record is marked corrupt.
    """

    folder: str
    declared: StructType | str | None = None
    new_columns: NewColumns = NewColumns.IGNORE
    bad_records: BadRecords = BadRecords.SET_ASIDE
    infer_types: bool = False
    hints: str | None = None
    misfits: TypeMismatchPolicy | None = None

    def __post_init__(self) -> None:
        if self.new_columns == NewColumns.RESCUE and self.misfits not in (
            None,
            TypeMismatchPolicy.RESCUE,
        ):
            raise ValueError(
                "Where new columns are rescued, values that do not fit are rescued too"
            )

    @property
    def misfit_rule(self) -> TypeMismatchPolicy:
        return self.misfits or (
            TypeMismatchPolicy.RESCUE
            if self.new_columns == NewColumns.RESCUE
            else TypeMismatchPolicy.CORRUPT
        )

    def allow(self, spark: SparkSession, columns: StructType | str) -> None:
        """Add ``columns`` to the saved schema so that the next run accepts files containing them."""
        store = self.open(spark)
        if (
            schema := add_missing_fields(store.schema(), as_schema(columns))
        ) != store.schema():
            store.save(schema)

    def open(self, spark: SparkSession) -> SchemaStore:
        """Open the schema store, initializing an empty one with the declared schema, if any."""
        store = SchemaStore(spark, self.folder)
        if self.declared is not None and store.latest() is None:
            store.save(apply_schema_hints(as_schema(self.declared), self.hints))
        return store


class FileRefused(RuntimeError):
    """Raised when a file stops an ingest. No rows from it or any later file were written."""

    status = "refused"

    def __init__(self, file_name: str, reason: str):
        super().__init__(f"{file_name} {reason}")
        self.file_name = file_name


class UnknownColumnsError(FileRefused):
    """Raised when a file contains ``columns`` that are not in the schema."""

    def __init__(self, file_name: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            file_name, f"has columns outside the schema: {', '.join(self.columns)}"
        )


class BadRecordError(FileRefused):
    """Raised when a file contains a corrupt ``record``."""

    status = "failed"

    def __init__(self, file_name: str, record: str):
        self.record = record
        super().__init__(file_name, f"has a bad record: {record}")


def await_rejection(run: StreamRun) -> FileRefused | None:
    """Wait for a strict ingest to finish and return its ``FileRefused``, if any."""
    try:
        run.finish()
    except FileRefused as error:
        return error
    return None
