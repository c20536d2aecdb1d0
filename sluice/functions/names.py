"""Helpers for data-derived column names, which may contain dots or backticks or differ only in case."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    # Escape ${...} so that Spark's variable substitution does not replace it with a config value.
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def named(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as struct field access."""
    return F.col(quoted(name))


def make_unique_column_names(
    raw_names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return one unique column name per input, comparing case-insensitively as Spark does.

    Names that are empty, reserved or already used get a numeric suffix. Appending more inputs
    never changes the names assigned to earlier ones.
    """
    used_names = {"", *(name.lower() for name in reserved)}
    unique_names = []
    for raw_name in raw_names:
        name, suffix = raw_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{raw_name}_{suffix}"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
