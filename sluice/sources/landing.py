"""Landing zones: file discovery, filtering and batch size limits."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import compress

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from sluice.session import scoped_settings
from sluice.sources.formats import get_provider
from sluice.storage import Location, map_concurrently, load_paths

FILE_COLUMN = "_file"
ARRIVAL_COLUMN = "_arrival"
ARRIVAL_TYPE = (
    "struct<landed_at: timestamp, file_name: string, block: bigint, row: bigint>"
)

_FIXED_SCHEMAS = {
    "text": "value string",
    "binaryFile": "path string, modificationTime timestamp, length bigint, content binary",
}
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}

# By default Spark silently skips a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# File names that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = re.compile(r"^[.]|^_[^=]*$|^_(common_)?metadata|[.]_COPYING_$")

# Escape sequences used by ``escape_file_name``, in decoding order.
_ESCAPES = {"~%00": "", "~%3A": ":", "~%7E": "~"}


@dataclass(frozen=True)
class Landing:
    """A directory that is scanned recursively for incoming files.

    Each row includes a ``_file`` metadata struct: the file's relative path (``name``), its landing
    time (``landed_at``), its ``size``, and the offset of the row's input split (``block``).

    Spark ignores empty files and names that start with a dot or an underscore, and cannot open
    names containing a colon. ``hidden_names`` lists the ignored names. A file whose name is escaped
    with ``escape_file_name`` is read regardless of its name, and its rows report the original name.

    Attributes:
        pattern: Glob that file names must match to be read.
        max_files: Maximum number of files per batch, oldest first.
        max_bytes: Maximum bytes per batch, such as ``"10g"``; a larger file gets its own batch.
        include_existing: Whether a new stream processes files already present when it first starts.
        line_end: Line separator; defaults to LF, CR or CRLF.
    """

    folder: str
    pattern: str | None = None
    max_files: int | None = None
    max_bytes: int | str | None = None
    include_existing: bool = True
    line_end: str | None = None

    def __post_init__(self) -> None:
        if self.max_files is not None and self.max_bytes is not None:
            raise ValueError("Cap a batch by files or by bytes, not by both")

    def stream(
        self,
        spark: SparkSession,
        file_format: str,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read all existing and future files as a streaming DataFrame."""
        reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if self.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        if self.max_bytes is not None:
            reader = reader.option(
                "maxBytesPerTrigger", parse_byte_size(self.max_bytes)
            )
        root = Location(spark, self.folder)
        return _with_file_metadata(
            self._configure(reader, file_format, schema).load(root.pattern), root
        )

    def read(
        self,
        spark: SparkSession,
        file_format: str,
        schema: StructType | str | None = None,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the existing files as a batch, optionally restricted to ``names``."""
        root = Location(spark, self.folder)
        paths = (
            [root]
            if names is None
            else [root / escape_file_name(name) for name in names]
        )
        if names:
            paths = list(compress(paths, map_concurrently(Location.exists, paths)))
        reader = self._configure(spark.read, file_format, schema)
        return _with_file_metadata(load_paths(spark, reader, paths), root)

    def hidden_names(self, spark: SparkSession) -> list[str]:
        """List directories, and files matching ``pattern``, that Spark ignores because of their names."""
        root, level_glob, hidden = Location(spark, self.folder), "*", []
        while entries := root.glob(level_glob):
            candidates = (
                entry
                for entry in entries
                if _HIDDEN_FILE_PATTERN.search(entry.name) and entry.name != "_SUCCESS"
            )
            hidden += [
                e
                for e in candidates
                if fnmatchcase(e.name, self.pattern or "*") or e.is_folder()
            ]
            level_glob = f"[^_.]*/{level_glob}"
        return [entry.path.removeprefix(f"{root.path}/") for entry in hidden]

    def _configure(
        self,
        reader: DataFrameReader | DataStreamReader,
        file_format: str,
        schema: StructType | str | None,
    ) -> DataFrameReader | DataStreamReader:
        schema = _FIXED_SCHEMAS.get(file_format, schema)
        if schema is None:
            raise ValueError(
                f"Declare a schema for the {file_format} files in {self.folder}"
            )
        reader = reader.format(get_provider(file_format)).schema(schema)
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": self.pattern,
            "lineSep": self.line_end,
        }
        return reader.options(
            **{key: value for key, value in options.items() if value is not None}
        )


def escape_file_name(name: str) -> str:
    """Escape a relative file path so that Spark can read it. Most names are unchanged."""

    def escape_segment(segment: str) -> str:
        segment = re.sub("~(?=%(00|3A|7E))", "~%7E", segment).replace(":", "~%3A")
        if segment and not _HIDDEN_FILE_PATTERN.search(segment):
            return segment
        return f"~%00{segment}".replace("._COPYING_", ".~%00_COPYING_")

    return "/".join(
        segment if segment == ".." else escape_segment(segment)
        for segment in name.split("/")
    )


def file_name() -> Column:
    """Return the ``file_name`` column: the source file's path relative to the landing directory."""
    return F.col(FILE_COLUMN)["name"].alias("file_name")


def with_arrival(batch_df: DataFrame) -> DataFrame:
    """Add ``_arrival``, a sort key of landing time, file name and position within the file.

    Apply this directly after reading, before any shuffle: a task reads its split sequentially,
    so the monotonically increasing ID gives the same order on every read of that split.
    """
    file_fields = (f"{FILE_COLUMN}.{field}" for field in ("landed_at", "name", "block"))
    return batch_df.withColumn(
        ARRIVAL_COLUMN,
        F.struct(*file_fields, F.monotonically_increasing_id()).cast(ARRIVAL_TYPE),
    )


def stable_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep input splits consistent across reads in this context, even if the executor count changes."""
    config_key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(config_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return scoped_settings(spark, {config_key: min_partitions})


def parse_byte_size(size: int | str) -> int:
    """Convert a size such as ``"10g"`` or ``"512MB"`` to bytes. Units are powers of 1024."""
    match = re.fullmatch(r"(\d+) ?([kmgt]?)(?:i?b)?", str(size).lower())
    if match is None:
        raise ValueError(f"Not a size in bytes: {size!r}")
    return int(match[1]) * _BYTE_UNITS[match[2]]


def _with_file_metadata(df: DataFrame, root: Location) -> DataFrame:
    name = root.relative_name("_metadata.file_path")
    for escape_sequence, replacement in _ESCAPES.items():
        name = F.replace(name, F.lit(escape_sequence), F.lit(replacement))
    file_metadata = F.struct(
        name.alias("name"),
        F.expr("_metadata.file_modification_time AS landed_at"),
        F.expr("_metadata.file_size AS size"),
        F.expr("_metadata.file_block_start AS block"),
    )
    return df.select("*", file_metadata.alias(FILE_COLUMN))
