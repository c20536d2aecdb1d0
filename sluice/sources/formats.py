"""Read and write directories of files with options that round-trip values losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from sluice.functions.names import named
from sluice.storage import Location

# Spark ships this format, but only the separate spark-avro package registers its short name.
_PROVIDERS = {"avro": "org.apache.spark.sql.avro.AvroFileFormat"}

# By default, text formats truncate timestamps to milliseconds, and CSV trims spaces and uses backslash escapes.
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
_CSV_OPTIONS = {
    **_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_provider(file_format: str) -> str:
    """Return the Spark data source provider name for a file format."""
    return _PROVIDERS.get(file_format, file_format)


def write_options(file_format: str) -> dict[str, str]:
    """Return writer options that preserve whitespace, empty strings and microsecond precision."""
    return {"csv": _CSV_OPTIONS, "json": _TIMESTAMP_OPTIONS}.get(file_format, {})


def read_options(file_format: str) -> dict[str, str]:
    """Return reader options for files written with ``write_options``."""
    if file_format != "csv":
        return write_options(file_format)
    # Null is written as an empty field and an empty string as "". The reader only distinguishes
    # them if nullValue is non-empty, so use a random sentinel that never occurs in the data.
    return {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex}


def normalize_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Convert empty strings to null in partition columns, since both map to the same directory."""
    string_columns = [
        name
        for name in partition_by
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns(
        {name: F.when(named(name) != "", named(name)) for name in string_columns}
    )


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a directory, overwriting any previous export."""
    if partition_by:
        df = normalize_partition_values(df, partition_by).hint(
            "rebalance", *partition_by
        )
    writer = df.write.format(get_provider(file_format)).options(
        **write_options(file_format)
    )
    writer.partitionBy(*partition_by).mode("overwrite").save(path)


def read_folder(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    line_feeds: bool = False,
    **options: str,
) -> DataFrame:
    """Read a directory of files. Without a schema, CSV and JSON take an extra pass to infer one.

    Set ``line_feeds`` if values may contain newlines. This makes CSV files non-splittable.
    """
    if line_feeds and file_format == "csv":
        options["multiLine"] = "true"
    reader = spark.read.format(get_provider(file_format)).options(
        **read_options(file_format) | options
    )
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.load(Location(spark, path).pattern)
