"""Predefined queries over the shop's datasets. Each takes ``(spark, data_dir)``.

Queries that need a landing directory replay an archived feed, and queries that write a table use
a new directory under ``spark.checkpoint.dir``. If a query can be expressed in SQL, its module
defines the DuckDB equivalent as ``<QUERY>_SQL``, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{m.name}")
        for m in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or ``None`` if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
