"""Create small lookup DataFrames from in-memory Python rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return a ``StructType`` unchanged."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence[Any]],
    schema: StructType | str | Sequence[str],
) -> DataFrame:
    """Create a DataFrame from tuples, given a schema or column names whose types are inferred.

    Rows are passed as an Arrow table, so the planner knows their size and no Python worker starts.
    """
    rows = list(rows)
    if not isinstance(schema, StructType | str):
        schema = spark.createDataFrame(rows, list(schema)).schema
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
