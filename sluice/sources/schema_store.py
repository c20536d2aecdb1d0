"""Versioned schema storage, with one immutable, numbered JSON file per version."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.sources.rows import from_rows
from sluice.storage import Location

_HISTORY_SCHEMA = (
    "version int, column_name string, data_type string, position int, is_new boolean, "
    "file_name string"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedSchema:
    """A schema version and the metadata saved with it."""

    version: int
    schema: StructType
    notes: Mapping[str, Any]


class SchemaStore:
    """Persists the versions of a schema in a directory so that they survive restarts."""

    def __init__(self, spark: SparkSession, schema_dir: str):
        self._spark = spark
        self._folder = Location(spark, schema_dir)

    def latest(self) -> SavedSchema | None:
        files = self._files()
        return _load_schema(files[-1]) if files else None

    def schema(self) -> StructType:
        """Return the latest schema, or an empty schema if no version has been saved."""
        saved = self.latest()
        return saved.schema if saved else StructType()

    def save(
        self, schema: StructType, staging: Location | None = None, **notes: Any
    ) -> SavedSchema:
        """Write the next version to the store, or to a ``staging`` directory that is moved in later.

        Use the ``file_name`` note to record the input file that triggered the new version.
        """
        version = len(self._files())
        payload = json.dumps(
            {"version": version, "schema": schema.jsonValue(), "notes": notes}
        )
        ((staging or self._folder) / f"{version:06d}.json").write_text(payload)
        log.info(
            "Saved schema version %d in %s: %s",
            version,
            self._folder.path,
            schema.names,
        )
        return SavedSchema(version, schema, notes)

    def history(self) -> DataFrame:
        """Return one row per version and column, with its type, position and whether it is new."""
        rows, seen_columns = [], set()
        for saved in map(_load_schema, self._files()):
            source_file = saved.notes.get("file_name")
            for position, field in enumerate(saved.schema, start=1):
                data_type = field.dataType.simpleString()
                is_new = field.name not in seen_columns
                rows.append(
                    (
                        saved.version,
                        field.name,
                        data_type,
                        position,
                        is_new,
                        source_file,
                    )
                )
            seen_columns.update(saved.schema.names)
        return from_rows(self._spark, rows, _HISTORY_SCHEMA)

    def _files(self) -> list[Location]:
        return [file for file in self._folder.children() if file.name.endswith(".json")]


def _load_schema(file: Location) -> SavedSchema:
    payload = json.loads(file.read_text())
    return SavedSchema(
        payload["version"], StructType.fromJson(payload["schema"]), payload["notes"]
    )
