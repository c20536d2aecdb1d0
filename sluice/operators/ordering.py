"""Sort key encoding and boundaries for range partitioning rows into roughly equal slices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sluice.functions.names import named

SAMPLES_PER_SLICE = 128

# Above this total sample size, each slice gets fewer samples and the slices become less balanced.
_SAMPLE_BUDGET = 500_000
_MIN_SAMPLES_PER_SLICE = 4


@dataclass(frozen=True)
class Descending:
    """A descending sort key with nulls last. A plain column name sorts ascending with nulls first."""

    column: str


SortKey = str | Descending


def sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    """Convert ``keys`` to sort expressions for ``orderBy``."""
    return [
        named(k.column).desc() if isinstance(k, Descending) else named(k) for k in keys
    ]


def build_sort_key(schema: StructType, keys: Sequence[SortKey]) -> Column:
    """Build a struct that sorts in the order given by ``keys`` and serializes losslessly to JSON."""
    parts = []
    for key in keys:
        name = key.column if isinstance(key, Descending) else key
        value, data_type = _encode_sortable(named(name), schema[name].dataType)
        parts += (
            _encode_descending(value, data_type)
            if isinstance(key, Descending)
            else [value]
        )
    return F.struct(
        *(part.alias(f"k{i}") for i, part in enumerate(parts or [F.lit(0)]))
    )


@dataclass(frozen=True)
class RangeBoundaries:
    """Slice boundaries stored as JSON-encoded struct keys in ascending order.

    They are embedded in query plans as literals, so slice assignment is stable across recomputation.
    """

    values: Sequence[str]
    key_type: DataType

    @classmethod
    def from_sample(
        cls,
        df: DataFrame,
        keys: Sequence[Column],
        n_slices: int,
        n_rows: int,
        samples_per_slice: int = SAMPLES_PER_SLICE,
    ) -> list[RangeBoundaries]:
        """Estimate boundaries for ``n_slices`` slices per key in one pass. Sampling only affects balance."""
        target_size = max(
            min(samples_per_slice * n_slices, _SAMPLE_BUDGET),
            _MIN_SAMPLES_PER_SLICE * n_slices,
        )
        sample = df.sample(fraction=min(1.0, target_size / max(n_rows, 1)), seed=0)
        sample = sample.select(*(key.alias(f"key_{i}") for i, key in enumerate(keys)))

        def select_boundaries(name: str) -> Column:
            n_samples = f"bigint(size({name}))"
            n_ranges = f"least({n_slices}, {n_samples})"
            indices = f"filter(sequence(0, {n_ranges} - 1), n -> n > 0)"
            return F.expr(
                f"transform({indices}, n -> to_json({name}[n * {n_samples} div {n_ranges}]))"
            )

        sorted_keys = sample.agg(
            *(F.sort_array(F.collect_list(name)).alias(name) for name in sample.columns)
        )
        boundaries = sorted_keys.select(*map(select_boundaries, sample.columns)).first()
        return [
            cls(values, field.dataType)
            for values, field in zip(boundaries, sample.schema.toNullable())
        ]

    def at(self, index: Column) -> Column:
        """Return the boundary at the zero-based ``index``, or null if it is out of range."""
        return F.get(self._constant(self.values), index)

    def locate(
        self, df: DataFrame, key: Column, key_col: str, slice_col: str
    ) -> DataFrame:
        """Add each row's sort key and slice ID, the number of boundaries at or below that key.

        The binary search is unrolled into one projection per step so that Spark can generate
        straight-line code for it. A loop in a higher-order function would be interpreted.
        """
        df = df.withColumns({key_col: key.cast(self.key_type), slice_col: F.lit(0)})
        node, key = F.col(slice_col), F.col(key_col)
        left_child = F.shiftleft(node, 1)
        right_child = left_child.bitwiseOR(1)
        for bit in reversed(range(len(self.values).bit_length())):
            midpoints = self._constant(self.values[(1 << bit) - 1 :: 2 << bit])
            next_node = F.call_function(
                "if", F.get(midpoints, node) <= key, right_child, left_child
            )
            df = df.withColumn(slice_col, next_node)
        return df

    def _constant(self, values: Sequence[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(values)}]"), ArrayType(self.key_type))


def _encode_sortable(value: Column, data_type: DataType) -> tuple[Column, DataType]:
    """Return an order-preserving numeric or binary encoding of ``value``, along with its type."""
    if isinstance(data_type, StringType | BinaryType):
        return value.cast("binary"), BinaryType()
    if isinstance(data_type, TimestampNTZType):
        return value.cast("string").cast("binary"), BinaryType()
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value), LongType()
    if isinstance(data_type, DateType):
        return F.unix_date(value), IntegerType()
    if isinstance(data_type, BooleanType):
        return value.cast("int"), IntegerType()
    if isinstance(data_type, FloatType | DoubleType):
        # Adding zero normalizes -0.0 to 0.0, since Spark groups and sorts them as the same value.
        return value + 0.0, DoubleType()
    if isinstance(data_type, NumericType):
        return value, data_type
    raise TypeError(f"Cannot cut an order on {data_type.simpleString()}")


def _encode_descending(value: Column, data_type: DataType) -> list[Column]:
    """Return columns whose ascending order is the descending order of ``value``, with nulls last."""
    if isinstance(data_type, IntegralType):
        return [value.isNull(), F.bitwise_not(value)]
    if isinstance(data_type, BinaryType):
        # The "G" terminator sorts after every hex digit, so a string sorts before its own prefixes.
        inverted_hex = F.translate(F.hex(value), "0123456789ABCDEF", "FEDCBA9876543210")
        return [value.isNull(), F.concat(inverted_hex, F.lit("G"))]
    return [value.isNull(), ~F.isnan(value), -value]
