"""Merging a table's small files, partition by partition, without changing its rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.storage import Location, map_concurrently
from sluice.tables.layout import repartition_for_files
from sluice.tables.table import FILE_URL_COLUMN, FILES_PER_WAVE, Table

TARGET_FILE_BYTES = 128 * 2**20

# How much of a table one task sorts. Rows take about ten times their stored size in memory.
SORTED_BYTES_PER_TASK = 16 * 2**20

# A partition's files get jobs of their own once they fill this share of a file of the target size.
_MIN_SHARE_TO_JOIN = 1 / 64


@dataclass
class FileGroup:
    """Files of one partition folder that are rewritten together."""

    folder: str
    n_files: int = 0
    size_bytes: int = 0

    def files_needed(self, target_bytes: int) -> int:
        return math.ceil(self.size_bytes / target_bytes)


@dataclass(frozen=True)
class FileBatch:
    """The sizes of some files, by folder and name."""

    sizes: dict[str, dict[str, int]]

    @property
    def names(self) -> list[str]:
        return [name for files in self.sizes.values() for name in files]

    @property
    def groups(self) -> list[FileGroup]:
        return [
            FileGroup(folder, len(files), sum(files.values()))
            for folder, files in self.sizes.items()
        ]


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    small_bytes: int | None = None,
    max_small_files: int = 1,
    folders: Sequence[str] = ("",),
) -> list[FileGroup]:
    """Merge small files towards ``target_bytes`` each, and return the groups that were merged.

    A file is small below ``small_bytes``, by default the target. A partition is left untouched
    unless it has more than ``max_small_files`` of them and they would fit into fewer. Each wave of
    files is committed by itself, so a failure loses one wave at most.
    """
    table.recover()
    small = table.files(folders).filter(
        F.col("size_bytes") < (small_bytes or target_bytes)
    )
    small = small.withColumn("folder", parent_folder(F.col("file_path")))
    needed = F.ceil(F.sum("size_bytes") / target_bytes)
    is_crowded = (F.count("*") > F.greatest(needed, F.lit(max_small_files))).alias(
        "is_crowded"
    )
    crowded = small.groupBy("folder").agg(is_crowded).filter("is_crowded")
    merged = []
    for wave in iter_file_batches(small.join(crowded, "folder", "left_semi")):
        tiny, runs = FileBatch({}), []
        for group in wave.groups:
            if group.size_bytes < _MIN_SHARE_TO_JOIN * min(
                target_bytes, TARGET_FILE_BYTES
            ):
                tiny.sizes[group.folder] = wave.sizes[group.folder]
            else:
                runs += plan_file_merges(
                    wave.sizes[group.folder], group.files_needed(target_bytes)
                )
        staged = table.stage_joined(
            runs, into=_stage_small_partitions(table, tiny) if tiny.sizes else None
        )
        table.commit(
            staged, replaces=tiny.names + [name for run in runs for name in run]
        )
        merged += wave.groups
    return merged


def plan_file_merges(sizes: Mapping[str, int], n_files: int) -> list[list[str]]:
    """The runs of neighbouring files to join, so that at most ``n_files`` of similar size are left."""
    runs = [[] for _ in range(n_files)]
    before = 0
    total = sum(sizes.values())
    for name, size in sizes.items():
        runs[(before + size // 2) * n_files // (total + 1)].append(name)
        before += size
    return [run for run in runs if len(run) > 1]


def _stage_small_partitions(table: Table, tiny: FileBatch) -> Location:
    """Stage one file for each of any number of tiny partitions, in one job."""
    dealt = repartition_for_files(
        table.read(tiny.names, with_url=True),
        parent_folder(table.root.relative_name(FILE_URL_COLUMN)),
        dict.fromkeys(tiny.sizes, 1),
        sum(group.size_bytes for group in tiny.groups) // SORTED_BYTES_PER_TASK,
    )
    return table.stage(dealt.drop(FILE_URL_COLUMN))


@dataclass(frozen=True)
class AutoCompaction:
    """Compaction that follows each write, so that a stream's small files never pile up."""

    max_small_files: int = 32
    small_bytes: int = TARGET_FILE_BYTES // 2

    def after_write(self, table: Table, folders: Sequence[str] | None) -> None:
        """Check the folders that a write returned; after a skipped write, check all of them."""
        if not table.properties.auto_compact:
            return
        folders = self._crowded(table, [""] if folders is None else folders)
        target_bytes = 2 * self.small_bytes
        while folders:
            merged = compact(
                table, target_bytes, self.small_bytes, self.max_small_files, folders
            )
            # Merged files can compress so well that they are small again.
            folders = [
                g.folder
                for g in merged
                if g.files_needed(target_bytes) > self.max_small_files
            ]

    def _crowded(self, table: Table, folders: Sequence[str]) -> list[str]:
        """The partitions at or below ``folders`` with too many files of any size. Runs no job."""
        crowded = []
        while folders:
            listings = map_concurrently(
                lambda folder: (table.root / folder).children(), folders
            )
            entries = [
                (folder, e.name)
                for folder, found in zip(folders, listings)
                for e in found
            ]
            files = Counter(folder for folder, name in entries if "=" not in name)
            crowded += [
                folder for folder, n in files.items() if n > self.max_small_files
            ]
            folders = [
                f"{folder}/{name}".lstrip("/")
                for folder, name in entries
                if "=" in name
            ]
        return crowded


def iter_file_batches(files: DataFrame) -> Iterator[FileBatch]:
    """A listing in name order and in waves. Only a folder that fills a wave is spread over several."""
    listing = (
        files.select("file_path", "size_bytes").orderBy("file_path").toLocalIterator()
    )
    wave, n_files = FileBatch({}), 0
    for folder, entries in groupby(
        listing, lambda entry: entry.file_path.rpartition("/")[0]
    ):
        while some := dict(islice(entries, FILES_PER_WAVE)):
            if n_files + len(some) > FILES_PER_WAVE:
                yield wave
                wave, n_files = FileBatch({}), 0
            wave.sizes.setdefault(folder, {}).update(some)
            n_files += len(some)
    if n_files:
        yield wave


def parent_folder(file_path: Column) -> Column:
    """A relative path without its last part."""
    name = F.substring_index(file_path, "/", -1)
    return F.left(file_path, F.length(file_path) - F.length(name) - 1)
