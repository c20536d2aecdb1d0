"""File system helpers for small metadata files and renames on any Hadoop-compatible storage.

This module never handles row data and provides no delete operation.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from sluice.session import call_with_settings

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_REQUESTS = 16
_request_pool = ThreadPoolExecutor(
    CONCURRENT_REQUESTS, thread_name_prefix="sluice-storage"
)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one storage request per item concurrently, waiting for all to finish before raising any error."""
    futures = [_request_pool.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        hadoop_path = self._hadoop_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def __truediv__(self, relative: str) -> Location:
        """Resolve ``relative`` against this directory, rejecting absolute paths and path traversal."""
        if relative.startswith("/") or ".." in relative.split("/"):
            raise ValueError(f"{relative!r} does not lie below {self.path}")
        return self._at(f"{self.path}/{relative}") if relative else self

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self.path.rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The glob-escaped path, since Spark readers treat ``*``, ``?`` and brackets as wildcards."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._fs.exists(self._handle())

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._handle())

    def children(self) -> list[Location]:
        """List this directory's entries sorted by name, or return an empty list if it does not exist."""
        hadoop_path = self._handle()
        if not self._fs.exists(hadoop_path):
            return []
        return [
            self / path.rpartition("/")[2]
            for path in self._sorted_paths(self._fs.listStatus(hadoop_path))
        ]

    def glob(self, pattern: str) -> list[Location]:
        """List the entries matching a glob pattern relative to this directory, sorted by path."""
        statuses = self._fs.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}"))
        return [self._at(path) for path in self._sorted_paths(statuses)]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle())

    def read_text(self) -> str:
        stream = self._fs.open(self._handle())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._handle(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        target_path = target._handle()
        if self._fs.exists(target_path):
            raise FileExistsError(target.path)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._handle(), target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._handle(), epoch_millis, -1)

    def relative_name(self, url_col: str) -> Column:
        """Decode a URL column such as ``_metadata.file_path`` into a path relative to this directory."""
        # Escape "+" first: it is literal in a path, but URL decoding would turn it into a space.
        decoded_expr = f"url_decode(replace({url_col}, '+', '%2B'))"
        path_expr = f"if(contains({url_col}, '%'), {decoded_expr}, {url_col})"
        return F.expr(
            f"substr(replace({path_expr}, ':///', ':/'), {len(self.path) + 2})"
        )

    def _sorted_paths(self, statuses) -> list[str]:
        # Concatenate the paths in the JVM to fetch the whole listing in a single Py4J call.
        return sorted(
            filter(
                None,
                self._as_sequence(self._paths_of(statuses)).mkString("\0").split("\0"),
            )
        )

    def _at(self, path: str) -> Location:
        location = copy.copy(self)
        location.path = path
        return location

    def _handle(self):
        return self._hadoop_path(self.path)


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[Location]
) -> DataFrame:
    """Read the given files or directories, using one listing task per core instead of one per path."""
    settings = {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    return call_with_settings(
        spark, settings, lambda: reader.load([path.pattern for path in paths])
    )
