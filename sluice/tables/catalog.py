"""Register Parquet directories as Spark catalog tables and manage their column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from sluice.functions.names import literal, quoted
from sluice.sources.rows import from_rows
from sluice.storage import Location

_STATISTICS_FIELDS = (
    "col_name",
    "data_type",
    "num_nulls",
    "distinct_count",
    "min",
    "max",
    "max_col_len",
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_database(spark: SparkSession, name: str, folder: str | None = None) -> None:
    """Create a database if it does not exist, in ``folder`` or by default in the session's warehouse."""
    location_clause = f"LOCATION {literal(folder)}" if folder else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_table_name(name)} {location_clause}"
    )


def register(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Register a Parquet directory as a table if it is not in the catalog, and sync its metadata.

    The table is external, so dropping it does not delete the data files.
    """
    table = _quote_table_name(name)
    path = Location(spark, folder).path
    if spark.catalog.tableExists(table):
        _update_columns(spark, name, path, schema)
    elif "." in name:
        create_database(spark, name.rpartition(".")[0])
    clauses = [f"LOCATION {literal(path)}"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet {' '.join(clauses)}"
    )
    if properties:
        pairs = (
            f"{literal(key)} = {literal(value)}" for key, value in properties.items()
        )
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({', '.join(pairs)})")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    refresh(spark, name)


def add_partitions(
    spark: SparkSession, name: str, root: Location, folders: Sequence[str]
) -> None:
    """Register new partition directories under ``root`` without listing existing partitions."""

    def format_partition_value(segment: str) -> str:
        column, value = map(unquote, segment.split("="))
        return f"{quoted(column)} = {'NULL' if value == _NULL_PARTITION else literal(value)}"

    def build_clause(folder: str) -> str:
        partition_spec = ", ".join(map(format_partition_value, folder.split("/")))
        return f"PARTITION ({partition_spec}) LOCATION {literal((root / folder).path)}"

    if folders:
        spark.sql(
            f"ALTER TABLE {_quote_table_name(name)} ADD IF NOT EXISTS {' '.join(map(build_clause, folders))}"
        )
    refresh(spark, name)


def refresh(spark: SparkSession, name: str) -> None:
    """Invalidate the session's cached file listing for a catalog table."""
    spark.catalog.refreshTable(_quote_table_name(name))


def analyze(spark: SparkSession, name: str) -> None:
    """Compute and store optimizer statistics for all supported columns in a single scan."""
    columns = ", ".join(map(quoted, _scalar_columns(spark, name)))
    spark.sql(
        f"ANALYZE TABLE {_quote_table_name(name)} COMPUTE STATISTICS FOR COLUMNS {columns}"
    )


def column_statistics(spark: SparkSession, name: str) -> DataFrame:
    """Return the statistics stored by ``analyze``, one row per column, without scanning data.

    ``n_distinct`` is approximate. ``min_value`` and ``max_value`` represent dates as epoch days
    and timestamps as epoch seconds; string columns report ``max_length`` instead.
    """
    table = _quote_table_name(name)
    table_stats = _describe_extended(spark, table).get("Statistics", "")
    if not table_stats.endswith("rows"):
        raise ValueError(f"{name} has no statistics; analyze it first")
    column_stats = [
        _describe_extended(spark, f"{table} {quoted(c)}")
        for c in _scalar_columns(spark, name)
    ]
    raw_stats_df = from_rows(
        spark,
        ([stats[field] for field in _STATISTICS_FIELDS] for stats in column_stats),
        ", ".join(f"{field} string" for field in _STATISTICS_FIELDS),
    )
    n_rows = F.lit(table_stats.split()[-2]).cast("bigint")
    n_nulls = F.col("num_nulls").cast("bigint")
    has_string_values = (F.col("data_type") == "string") & (n_nulls < n_rows)
    return raw_stats_df.select(
        F.col("col_name").alias("column_name"),
        n_rows.alias("n_rows"),
        n_nulls.alias("n_nulls"),
        F.col("distinct_count").cast("bigint").alias("n_distinct"),
        _parse_numeric_statistic(F.col("min"), F.col("data_type")).alias("min_value"),
        _parse_numeric_statistic(F.col("max"), F.col("data_type")).alias("max_value"),
        F.when(has_string_values, F.col("max_col_len").cast("bigint")).alias(
            "max_length"
        ),
    )


def _update_columns(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Add missing columns to a catalog table.

    Column types cannot be altered, so an external table is dropped if any type has changed.
    """
    table = _quote_table_name(name)
    metadata = _describe_extended(spark, table)
    registered_path = metadata.get("Location")
    if registered_path is None or Location(spark, registered_path).path != path:
        raise ValueError(
            f"{name} already names {registered_path or 'a view'}, not {path}"
        )
    catalog_types = dict(spark.table(table).dtypes)
    has_type_change = any(
        f.name in catalog_types and catalog_types[f.name] != f.dataType.simpleString()
        for f in schema
    )
    if has_type_change and metadata["Type"] == "EXTERNAL":
        spark.sql(f"DROP TABLE {table}")
    elif new_fields := [field for field in schema if field.name not in catalog_types]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toDDL()})")


def _parse_numeric_statistic(raw_value: Column, data_type: Column) -> Column:
    timestamp = F.regexp_replace(raw_value, r" (?=[+-]\d+$)", "").try_cast("timestamp")
    return (
        F.when(data_type == "date", F.unix_date(raw_value.try_cast("date")))
        .when(data_type == "timestamp", F.unix_seconds(timestamp))
        .otherwise(raw_value.try_cast("double"))
    )


def _describe_extended(spark: SparkSession, target: str) -> dict[str, str]:
    return {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {target}").collect()
    }


def _scalar_columns(spark: SparkSession, name: str) -> list[str]:
    complex_types = StructType | ArrayType | MapType | VariantType
    return [
        f.name
        for f in spark.table(_quote_table_name(name)).schema
        if not isinstance(f.dataType, complex_types)
    ]


def _quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))
