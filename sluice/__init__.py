"""Incremental file ingestion, table maintenance and batch analytics on plain PySpark and Parquet."""

__version__ = "0.1.0"
