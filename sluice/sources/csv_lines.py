"""Parse delimited files with varying columns, using each file's own header."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluice.functions.delimited import is_blank, parse_field, split_fields
from sluice.session import cached
from sluice.sources.landing import ARRIVAL_COLUMN, with_arrival
from sluice.sources.records import (
    CORRUPT,
    RESCUED_COLUMN,
    TypeMismatchPolicy,
    to_storage_schema,
)


@dataclass(frozen=True)
class Header:
    """A distinct CSV header (first non-blank line), with its earliest file and its file count."""

    landed_micros: int
    file_name: str
    names: Sequence[str]
    n_files: int

    def beyond(self, known_columns: Sequence[str]) -> list[str]:
        """Return the distinct column names not in ``known_columns``, in header order."""
        return [name for name in dict.fromkeys(self.names) if name not in known_columns]


@contextmanager
def csv_files(lines: DataFrame, separator: str = ",") -> Iterator[CsvFiles]:
    """Yield a ``CsvFiles`` for text lines from a landing directory, caching headers until exit.

    Each file's header is extracted once, cached on the executors and joined back to the lines, so a
    large file is still read in parallel splits. Both scans must use the same splits; for batch
    reads, use ``stable_splits``.
    """
    lines = with_arrival(lines.filter(~is_blank(F.col("value"))))
    lines = lines.select(
        "value", ARRIVAL_COLUMN, F.col(ARRIVAL_COLUMN)["file_name"].alias("file_name")
    )
    first_lines_df = lines.groupBy("file_name").agg(
        F.min(F.struct(ARRIVAL_COLUMN, "value")).alias("line")
    )
    names = F.coalesce(split_fields(F.col("line.value"), separator), F.array())
    headers_df = first_lines_df.select(
        "file_name", F.col("line")[ARRIVAL_COLUMN].alias("header"), names.alias("names")
    )
    with cached(headers_df):
        yield CsvFiles(lines, headers_df, separator)


class CsvFiles:
    """CSV lines and their per-file headers, as created by ``csv_files``.

    Attributes:
        headers: The distinct headers, in order of first arrival.
    """

    def __init__(self, lines: DataFrame, headers_df: DataFrame, separator: str):
        self._lines = lines
        self._file_headers = headers_df
        self._separator = separator
        first_arrival = F.min(F.struct(F.unix_micros("header.landed_at"), "file_name"))
        header_rows = sorted(
            headers_df.groupBy("names").agg(first_arrival, F.count("*")).collect(),
            key=itemgetter(1),
        )
        self.headers = [
            Header(*arrival, names, n_files) for names, arrival, n_files in header_rows
        ]

    def records(
        self,
        schema: StructType,
        policy: TypeMismatchPolicy = TypeMismatchPolicy.CORRUPT,
    ) -> DataFrame:
        """Parse each record into the ``schema`` columns, ``file_name`` and ``_corrupt_record``.

        ``_arrival`` is the sort key for arrival order. Empty fields and columns missing from a file
        are null. A record is corrupt, with all columns null, if its quoting is malformed or its
        field count differs from its header's. A value that cannot be parsed as its type is null.
        """
        # No join hint: Spark broadcasts the headers if their known size allows, and shuffles otherwise.
        joined_df = self._lines.join(
            self._file_headers.select(*_header_mapping_columns(schema)), "file_name"
        )
        arrival = F.col(ARRIVAL_COLUMN)
        fields = F.col("fields")
        is_header = (arrival["block"] == F.col("header_block")) & (
            arrival["row"] == F.col("header_row")
        )
        valid_fields = F.when(F.array_size(fields) == F.col("width"), fields)
        # explode blocks predicate pushdown, which would repeat the split for each downstream filter.
        split_df = (
            joined_df.filter(~is_header)
            .withColumn("fields", split_fields(F.col("value"), self._separator))
            .withColumn("fields", F.explode(F.array(valid_fields)))
        )

        indices = range(len(schema))
        raw_values = {
            f"text_{i}": _get_field(fields, F.col("places")[i]) for i in indices
        }
        parsed_values = {
            f"value_{i}": parse_field(F.col(f"text_{i}"), schema[i].dataType)
            for i in indices
        }
        mismatched_values = {
            schema[i].name: F.when(F.isnull(f"value_{i}"), F.col(f"text_{i}"))
            for i in indices
            if not isinstance(schema[i].dataType, StringType)
        }
        is_corrupt, rescued_columns = fields.isNull(), []
        if policy is TypeMismatchPolicy.RESCUE:
            rescued_columns = [
                _build_rescued_data(fields, F.col("unknown"), mismatched_values).alias(
                    RESCUED_COLUMN
                )
            ]
        elif policy is TypeMismatchPolicy.CORRUPT and mismatched_values:
            is_corrupt |= F.coalesce(*mismatched_values.values()).isNotNull()
        return (
            split_df.withColumns(raw_values)
            .withColumns(parsed_values)
            .select(
                *(
                    F.col(column).alias(name)
                    for column, name in zip(
                        parsed_values, to_storage_schema(schema).names
                    )
                ),
                *rescued_columns,
                "file_name",
                ARRIVAL_COLUMN,
                F.when(is_corrupt, F.col("value")).alias(CORRUPT),
            )
        )


def _header_mapping_columns(schema: StructType) -> list[Column | str]:
    """Build a file's header position, schema column indices (-1 if missing) and unknown columns."""
    declared_names = F.lit(schema.names).cast("array<string>")

    def get_index(name: Column) -> Column:
        return (F.array_position("names", name) - 1).cast("int")

    def build_entry(name: Column) -> Column:
        return F.struct(name.alias("name"), get_index(name).alias("place"))

    return [
        "file_name",
        F.col("header.block").alias("header_block"),
        F.col("header.row").alias("header_row"),
        F.size("names").alias("width"),
        F.transform(declared_names, get_index).alias("places"),
        F.transform(F.array_except("names", declared_names), build_entry).alias(
            "unknown"
        ),
    ]


def _get_field(fields: Column, index: Column) -> Column:
    raw_value = F.get(fields, index)
    return F.when(raw_value != "", raw_value)


def _build_rescued_data(
    fields: Column, unknown_columns: Column, mismatched_values: dict[str, Column]
) -> Column:
    """Build a JSON object of raw unknown and type-mismatched values by column name; null if none."""

    def build_entry(name: Column, raw_value: Column) -> Column:
        return F.struct(name.alias("name"), raw_value.alias("text"))

    entries = F.concat(
        F.transform(
            unknown_columns,
            lambda column: build_entry(
                column["name"], _get_field(fields, column["place"])
            ),
        ),
        F.array(
            *(
                build_entry(F.lit(name), raw_value)
                for name, raw_value in mismatched_values.items()
            )
        ),
    )
    non_null_entries = F.sort_array(F.filter(entries, lambda e: e["text"].isNotNull()))
    rescued_json = F.get(
        F.array_remove(F.array(F.to_json(F.map_from_entries(non_null_entries))), "{}"),
        0,
    )
    may_need_rescue = (F.size(unknown_columns) > 0) | F.coalesce(
        F.lit(None), *mismatched_values.values()
    ).isNotNull()
    return F.when(may_need_rescue, rescued_json)
