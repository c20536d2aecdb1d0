"""A partitioned Parquet table whose writes can be retried after any failure.

The data is plain Parquet, readable with ``spark.read.parquet``. This module adds a stage-and-swap
commit protocol: Spark writes new files to a staging folder, a manifest marks them complete and
lists the files they replace, and renames move them into place. A job that fails before writing the
manifest changes nothing. If it fails afterwards, the next write completes the commit.

Everything except live data is stored in ``_sluice/``, which Spark's readers ignore::

    schemas/   the table's schema and properties, one file per version
    pending/   writes that are being staged or swapped in
    done/      one entry per committed write, used to make retries idempotent
    retired/   replaced files by replacement time, which ``retention`` lists once they expire

A table supports one writer at a time. ``read`` raises an error during a swap. A named table also
puts a non-Parquet marker file in each rewritten partition for the duration of the swap, so that
external readers fail instead of missing rows. Queries that are already running are not isolated.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from itertools import islice
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.names import named
from sluice.functions.times import epoch_micros
from sluice.session import run_in_parallel
from sluice.sources.formats import normalize_partition_values
from sluice.sources.rows import as_schema, from_rows
from sluice.sources.schema_store import SchemaStore
from sluice.storage import Location, map_concurrently, load_paths
from sluice.tables import catalog
from sluice.tables.conform import resolve_write_schema

CONTROL_FOLDER = "_sluice"
FILE_URL_COLUMN = "_file_url"

# Maximum number of file names that a job holds in memory per batch.
FILES_PER_WAVE = 20_000

# Readers can split a file across tasks only at row group boundaries.
_JOINED_ROW_GROUP_BYTES = 16 * 2**20

_MANIFEST_FILE = "complete.json"
_REPLACED_BATCH_PREFIX = "replaces-"
_INCOMPLETE_WRITE_MARKER = "write-half-done"
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableProperties:
    """Settings that are persisted with a table and apply to the jobs that write to it.

    Attributes:
        record_changes: Streaming merges create numbered versions and publish a change feed.
        sized_writes: Partitioned appends are rebalanced first. Disable this to avoid a shuffle if
            all rows of an append go to one partition.
        auto_compact: Streams that support compaction compact small files after each write.
    """

    record_changes: bool = False
    sized_writes: bool = True
    auto_compact: bool = True


class Table:
    """A Parquet table in ``folder``. An existing table loads its saved partition columns and properties.

    If ``name`` is set, the table is registered in the catalog and kept in sync. If ``properties``
    are provided, they replace the saved ones on the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        name: str | None = None,
        properties: TableProperties | None = None,
    ):
        self.spark, self.name = spark, name
        self.root = Location(spark, folder)
        self.control = self.root / CONTROL_FOLDER
        self._schemas = SchemaStore(spark, (self.control / "schemas").path)
        self._is_registered = False
        metadata = saved.notes if (saved := self._schemas.latest()) else {}
        self.properties = properties or TableProperties(
            **metadata.get("properties", {})
        )
        self.partition_by = list(metadata.get("partition_by", partition_by))
        if partition_by and list(partition_by) != self.partition_by:
            raise ValueError(
                f"{folder} is partitioned by {self.partition_by}, not {partition_by}"
            )

    @property
    def exists(self) -> bool:
        return self._schemas.latest() is not None

    @property
    def schema(self) -> StructType:
        saved = self._schemas.latest()
        if saved is None:
            raise FileNotFoundError(f"No table has been created in {self.root.path}")
        return saved.schema

    def create(self, schema: StructType | str, add_columns: bool = False) -> Table:
        """Create the table if it does not exist. With ``add_columns``, add any missing columns.

        Parquet files already in the folder become part of the table.
        """
        self.recover()
        if add_columns or not self.exists:
            self._admit(as_schema(schema), add_columns)
        self._update_catalog()
        return self

    def read(
        self, files: Sequence[str] | None = None, with_url: bool = False
    ) -> DataFrame:
        """Read the whole table or only the given files. ``with_url`` adds a ``_file_url`` column."""
        if self._unswapped():
            raise RuntimeError(
                f"A write to {self.root.path} is half done; wait for its job, or recover()"
            )
        table_schema = self.schema
        schema = (
            StructType(list(table_schema)).add(FILE_URL_COLUMN, "string")
            if with_url
            else table_schema
        )
        if files is not None and not files:
            return from_rows(self.spark, [], schema)
        reader = self.spark.read.schema(table_schema).option("basePath", self.root.path)
        df = load_paths(
            self.spark, reader.format("parquet"), [self.root / f for f in files or [""]]
        )
        return (
            df.selectExpr("*", f"_metadata.file_path AS {FILE_URL_COLUMN}")
            if with_url
            else df
        ).to(schema)

    def files(self, folders: Sequence[str] = ("",)) -> DataFrame:
        """List the live data files in the whole table or under the given folders."""
        return list_files(self.spark, self.root, folders)

    def file_names(self) -> list[str]:
        """Return the sorted paths of the live data files, relative to the table root."""
        return sorted(self.each_file_name())

    def each_file_name(self, rows: DataFrame | None = None) -> Iterator[str]:
        """Lazily iterate over the live file names, or those in the ``_file_url`` column of ``rows``."""
        if rows is None:
            names_df = self.files().select("file_path").hint("rebalance")
        else:
            names_df = (
                rows.select(FILE_URL_COLUMN)
                .distinct()
                .select(self.root.relative_name(FILE_URL_COLUMN))
            )
        return (name for (name,) in names_df.toLocalIterator())

    def append(
        self,
        rows: DataFrame,
        write_id: str | None = None,
        add_columns: bool = False,
        **notes: Any,
    ) -> list[str] | None:
        """Append rows and return the folders written to, or None if ``write_id`` is already committed.

        Partitioned rows are rebalanced first: a small partition gets one file, and a skewed one is
        split across tasks according to its size.
        """
        if self.written(write_id) is not None:
            return None
        rows = self.conform(rows, add_columns)
        if self.partition_by and self.properties.sized_writes:
            rows = self.rebalanced(rows)
        return self.commit(self.stage(rows), write_id, **notes)

    def overwrite(
        self, rows: DataFrame, write_id: str | None = None
    ) -> list[str] | None:
        """Replace all rows. The new rows may be derived from the table's current contents."""
        if self.written(write_id) is not None:
            return None
        rows = self.rebalanced(self.conform(rows))
        return self.commit(self.stage(rows, replaces=self.each_file_name()), write_id)

    def written(self, write_id: str | None) -> dict[str, Any] | None:
        """Recover interrupted writes, then return the commit metadata for ``write_id``, or None if absent."""
        self.recover()
        if write_id is None or not self._marker(write_id).exists():
            return None
        return json.loads(self._marker(write_id).read_text())["notes"]

    def write_count(self) -> int:
        """Return the number of committed writes, which increases whenever the table may have changed."""
        return len((self.control / "done").children())

    def conform(self, rows: DataFrame, add_columns: bool = False) -> DataFrame:
        """Align ``rows`` with the table schema, creating the table or evolving its schema as needed."""
        schema = self._admit(rows.schema, add_columns)
        return normalize_partition_values(rows.to(schema), self.partition_by)

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` into evenly sized tasks that each write to few table partitions."""
        return rows.hint("rebalance", *map(named, self.partition_by))

    def staging_folder(self) -> Location:
        """Return a unique staging location for one write, to be passed as ``into``."""
        return self.control / "pending" / uuid.uuid4().hex / "files"

    def stage(
        self,
        rows: DataFrame,
        max_rows_per_file: int = 0,
        replaces: Iterable[str] = (),
        into: Location | None = None,
    ) -> Location:
        """Write conformed rows, without repartitioning, to a staging folder hidden from readers.

        The file names in ``replaces`` are recorded alongside the staged data. A write of any size
        can be staged in batches ``into`` the same folder and then committed as a unit.
        """
        staged = into or self.staging_folder()
        options = dict(_WRITE_OPTIONS)
        if max_rows_per_file:
            options["maxRecordsPerFile"] = str(max_rows_per_file)
        rows.write.options(**options).partitionBy(*self.partition_by).parquet(
            staged.path, mode="append"
        )
        file_names = iter(replaces)
        while batch := list(islice(file_names, FILES_PER_WAVE)):
            (staged.parent / f"{_REPLACED_BATCH_PREFIX}{uuid.uuid4().hex}").write_text(
                json.dumps(batch)
            )
        return staged

    def stage_joined(
        self, file_groups: Sequence[Sequence[str]], into: Location | None = None
    ) -> Location:
        """Compact each group of table files into one staged file. A group must not span partitions.

        A single task streams each group's rows to the output, with no shuffle, sort or caching.
        """
        staged = into or self.staging_folder()
        self._join(self.root, file_groups, staged)
        return staged

    def join_staged(
        self, staged: Location, file_groups: Sequence[Sequence[str]]
    ) -> None:
        """Replace each group of staged, uncommitted files with one compacted file."""
        self._join(staged, file_groups, staged)
        self._retire(staged, [name for group in file_groups for name in group])

    def stage_schema(self, staged: Location, schema: StructType) -> None:
        """Stage a new schema that takes effect in the same commit as the staged files."""
        self._schemas.save(
            schema.toNullable(), staged / CONTROL_FOLDER / "schemas", **self._notes()
        )
        self._is_registered = False

    def commit(
        self,
        staged: Location,
        write_id: str | None = None,
        replaces: Sequence[str] = (),
        clock: datetime | None = None,
        **notes: Any,
    ) -> list[str]:
        """Swap staged files in for the files they replace, and return the folders written to.

        The replaced files are those recorded by ``stage`` plus any in ``replaces``. Their
        replacement time is ``clock``, which defaults to now.
        """
        manifest = {
            "id": write_id or uuid.uuid4().hex,
            "replaces": list(replaces),
            "notes": notes,
        }
        rewritten_folders = set()
        for batch in _read_replaced_batches(staged.parent, manifest):
            if not all(
                map_concurrently(lambda name: (self.root / name).exists(), batch)
            ):
                raise RuntimeError(
                    f"Another job rewrote {self.root.path} meanwhile; run this one again"
                )
            rewritten_folders.update(name.rpartition("/")[0] for name in batch)
        if self.name and rewritten_folders:
            manifest["guarded"] = sorted(
                rewritten_folders.union(self._partitions_below(staged, [""]))
            )
        (staged.parent / _MANIFEST_FILE).write_text(json.dumps(manifest))
        return self._swap(staged.parent, clock)

    def recover(self) -> None:
        """Complete any commits that were interrupted after their manifest was written."""
        for write_folder in self._unswapped():
            log.warning("Finishing an interrupted write to %s", self.root.path)
            self._is_registered = False
            self._swap(write_folder)

    def _join(
        self, source: Location, file_groups: Sequence[Sequence[str]], staged: Location
    ) -> None:
        spark = self.spark
        partition_columns = {name.lower() for name in self.partition_by}
        schema = StructType(
            [
                field
                for field in self.schema
                if field.name.lower() not in partition_columns
            ]
        )
        options = {**_WRITE_OPTIONS, "parquet.block.size": str(_JOINED_ROW_GROUP_BYTES)}

        def compact_files(file_names: Sequence[str]) -> None:
            df = load_paths(
                spark,
                spark.read.format("parquet").schema(schema),
                [source / n for n in file_names],
            )
            # Concurrent jobs cannot share an output folder.
            temp_folder = staged.parent / f"joined-{uuid.uuid4().hex}"
            df.coalesce(1).write.options(**options).parquet(temp_folder.path)
            for file in temp_folder.glob("part-*"):
                file.move_to((staged / file_names[0]).parent / file.name)

        run_in_parallel(
            spark,
            [partial(compact_files, group) for group in file_groups],
            spark.sparkContext.defaultParallelism,
        )

    def _unswapped(self) -> list[Location]:
        return [
            folder
            for folder in (self.control / "pending").children()
            if (folder / _MANIFEST_FILE).exists()
        ]

    def _notes(self) -> dict[str, Any]:
        return {
            "partition_by": self.partition_by,
            "properties": asdict(self.properties),
        }

    def _admit(self, incoming_schema: StructType, add_columns: bool) -> StructType:
        saved = self._schemas.latest()
        schema = (
            resolve_write_schema(saved.schema, incoming_schema, add_columns)
            if saved
            else incoming_schema.toNullable()
        )
        if saved is None or (schema, self._notes()) != (saved.schema, saved.notes):
            self._schemas.save(schema, **self._notes())
            self._is_registered = False
        return schema

    def _swap(self, write_folder: Location, clock: datetime | None = None) -> list[str]:
        """Publish a fully staged write, skipping renames that an earlier attempt completed."""
        manifest = json.loads((write_folder / _MANIFEST_FILE).read_text())
        guarded_folders = manifest.get("guarded", [])

        def add_incomplete_marker(folder: str) -> None:
            if not (file := self.root / folder / _INCOMPLETE_WRITE_MARKER).exists():
                file.write_text("Wait for the job that writes here, or run it again.")

        def remove_incomplete_marker(folder: str) -> None:
            (self.root / folder / _INCOMPLETE_WRITE_MARKER).move_to(
                write_folder / f"{_INCOMPLETE_WRITE_MARKER}-{uuid.uuid4().hex}"
            )

        map_concurrently(add_incomplete_marker, guarded_folders)
        moved_paths = _move_tree(write_folder / "files", self.root)
        n_replaced = sum(
            self._retire(self.root, batch, clock)
            for batch in _read_replaced_batches(write_folder, manifest)
        )
        new_folders = {name for name in moved_paths if "=" in name.rpartition("/")[2]}
        self._update_catalog([*new_folders, *guarded_folders])
        map_concurrently(remove_incomplete_marker, guarded_folders)
        write_folder.move_to(self._marker(manifest["id"]).parent)
        log.info(
            "Wrote %s to %s, replacing %d files",
            manifest["id"],
            self.root.path,
            n_replaced,
        )
        return sorted(
            new_folders
            | {name.rpartition("/")[0] for name in set(moved_paths) - new_folders}
        )

    def _retire(
        self, source: Location, file_names: Sequence[str], clock: datetime | None = None
    ) -> int:
        """Move the files that still exist to ``retired/`` and return the number moved."""
        retired_folder = (
            self.control / "retired" / f"{epoch_micros(clock)}_{uuid.uuid4().hex}"
        )

        def retire_file(index: int) -> bool:
            file = source / file_names[index]
            if file_exists := file.exists():
                file.move_to(retired_folder / f"{index}-{file.name}")
            return file_exists

        return sum(map_concurrently(retire_file, range(len(file_names))))

    def _marker(self, write_id: str) -> Location:
        return (
            self.control / "done" / f"write-{quote(write_id, safe='')}" / _MANIFEST_FILE
        )

    def _update_catalog(self, new_folders: Sequence[str] = ()) -> None:
        if self.name is None:
            return
        if self._is_registered:
            partitions = (
                self._partitions_below(self.root, new_folders)
                if self.partition_by
                else []
            )
            catalog.add_partitions(self.spark, self.name, self.root, partitions)
        else:
            properties = {
                f"sluice.{key}": json.dumps(value)
                for key, value in asdict(self.properties).items()
            }
            catalog.register(
                self.spark,
                self.name,
                self.root.path,
                self.schema,
                self.partition_by,
                properties,
            )
            self._is_registered = True

    def _partitions_below(self, root: Location, folders: Sequence[str]) -> list[str]:
        """Return the leaf partition folders at or under ``folders``, relative to ``root``."""

        def expand_partition(folder: str) -> list[str]:
            if folder.count("=") == len(self.partition_by):
                return [folder]
            return [
                f"{folder}/{c.name}".lstrip("/")
                for c in (root / folder).children()
                if "=" in c.name
            ]

        for _ in self.partition_by:
            folders = [
                folder
                for expanded in map_concurrently(expand_partition, folders)
                for folder in expanded
            ]
        return sorted(set(folders))


def make_write_id(application: str, version: int) -> str:
    """Build the write ID for a version of an application's output."""
    return f"{application}.{version}"


def list_files(
    spark: SparkSession, root: Location, folders: Sequence[str]
) -> DataFrame:
    """List files in ``folders`` with ``file_path`` (relative to ``root``), ``size_bytes`` and ``modified_at``.

    Spark lists large folders in parallel, and no file is opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = load_paths(
        spark, reader, [root / name for name in folders if (root / name).exists()]
    )
    return files.select(
        root.relative_name("_metadata.file_path").alias("file_path"),
        F.expr("length AS size_bytes"),
        F.expr("modificationTime AS modified_at"),
    )


def _read_replaced_batches(
    write_folder: Location, manifest: dict[str, Any]
) -> Iterator[list[str]]:
    yield manifest["replaces"]
    yield from (
        json.loads(file.read_text())
        for file in write_folder.children()
        if file.name.startswith(_REPLACED_BATCH_PREFIX)
    )


def _move_tree(source: Location, target: Location) -> list[str]:
    """Merge ``source`` into ``target``, moving whole folders where possible. Return the moved data paths."""

    def move_if_absent(name: str) -> bool:
        is_absent = not (target / name).exists()
        if is_absent:
            (source / name).move_to(target / name)
        return is_absent

    def list_children(name: str) -> list[str]:
        folder = source / name
        children = folder.children() if folder.is_folder() else []
        return [f"{name}/{child.name}".lstrip("/") for child in children]

    moved_paths, existing_paths = [], [""]
    while existing_paths:
        names = [
            name
            for listing in map_concurrently(list_children, existing_paths)
            for name in listing
        ]
        results = map_concurrently(move_if_absent, names)
        moved_paths += [name for name, was_moved in zip(names, results) if was_moved]
        existing_paths = [
            name for name, was_moved in zip(names, results) if not was_moved
        ]
    return [name for name in moved_paths if name.split("/")[0] != CONTROL_FOLDER]
