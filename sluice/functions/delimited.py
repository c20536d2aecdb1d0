"""Splitting of delimited text lines and strict parsing of their fields.

Spark's CSV reader maps fields by position, so a file with reordered columns silently loads wrong
values, and it validates only the columns that a query selects. These expressions split the entire
line, so fields can be mapped by name and malformed lines are detected regardless of column pruning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampType,
)

from sluice.functions.times import parse_date, parse_timestamp


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def split_fields(line: Column, separator: str = ",") -> Column:
    """Split a line into an array of fields, or return null if its quoting is malformed.

    Fields may be double-quoted, with embedded quotes escaped by doubling. Whitespace is preserved.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"The separator must be one character other than a quote: {separator!r}"
        )
    sep_pattern = separator if separator.isalnum() else "\\" + separator
    field_pattern = rf'("(?:[^"]++|"")*+"|(?!")[^{sep_pattern}]*+){sep_pattern}'
    terminated_line = F.concat(line, F.lit(separator))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(field_pattern), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, sep_pattern)).when(
        terminated_line.rlike(rf"\A(?:{field_pattern})++\z"), fields
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, or return null if it does not strictly match that type.

    Numbers are digits with an optional minus sign and, for fractional types, an optional decimal
    part. Dates and timestamps are ISO 8601. Booleans are ``true`` and ``false``.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, TimestampType):
        return parse_timestamp(text)
    value = text.try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return F.when(text.isin("true", "false"), value)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A-?\d+\z"), value)
    if isinstance(data_type, FractionalType):
        return F.when(
            text.rlike(r"\A-?\d+(?:\.\d+)?\z") & (F.abs(value) < float("inf")), value
        )
    raise TypeError(f"Delimited text cannot hold {data_type.simpleString()}")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
