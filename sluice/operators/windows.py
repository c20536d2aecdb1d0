"""Skew-resistant window functions that split large window partitions across tasks.

Spark evaluates each window partition (group) in a single task, which does not scale for global
orderings, low-cardinality partition keys or hot keys. ``SplitWindow`` computes the same results
from bounded row ranges called *pieces*:

1. Sampled boundaries range partition the rows, in window order, into balanced slices, one per task.
2. Within a slice, rows that share a group or tie with an adjacent boundary form separate pieces.
   Only those groups and ties can span slices.
3. Those pieces are aggregated, and each gets carry values from the preceding and following pieces.
   There are at most four per slice, so the carry table is bounded for any data and is broadcast.
4. A regular window runs within each piece, and its result is combined with the carry values.

The rows are shuffled once. The input is read several times, so materialize it first if it is
expensive to compute or non-deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluice.functions.names import named, quoted
from sluice.operators.ordering import (
    RangeBoundaries,
    SortKey,
    build_sort_key,
    sort_columns,
)

MIN_SLICE_ROWS = 100
MAX_SLICE_ROWS = 2_000_000

_KEY, _SLICE, _PIECE, _GROUP, _TIE, _CONTINUES = (
    f"_window_{name}" for name in ("key", "slice", "piece", "group", "tie", "continues")
)

# Piece offsets within a slice, in window order.
_LOWER_TIE, _LOWER_GROUP, _WHOLE_GROUPS, _UPPER_GROUP, _UPPER_TIE = range(5)
_PIECES_PER_SLICE = 5

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowFrame(Enum):
    """The window frame of an aggregate, relative to the current row within its group."""

    BEFORE_ROW = "the rows before this one"
    THROUGH_ROW = "the rows up to and including this one"
    THROUGH_TIES = "the rows up to the last one that ties with this one"
    GROUP = "all rows"


class _ColumnRegistry:
    """Collects and deduplicates the column expressions to compute in one step of the plan."""

    def __init__(self, step: str):
        self._step, self._names = step, {}
        self.columns: list[Column] = []

    def __call__(self, column: Column) -> Column:
        key = repr(column)
        if key not in self._names:
            self._names[key] = f"_window_{self._step}_{len(self._names)}"
            self.columns.append(column.alias(self._names[key]))
        return F.col(self._names[key])


class SplitWindow:
    """A window over ``rows``. Call its functions with column names and pass the results to ``select``.

    Rows with equal ``order_by`` values are ties. ``tie_break`` orders them for row-based functions
    and allows large sets of ties to be split across slices, so it should make the ordering unique::

        window = SplitWindow(employees, ["department"], [Descending("salary")], tie_break=["id"])
        window.select("id", window.rank().alias("rank"), window.sum("salary").alias("running_total"))
    """

    def __init__(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[SortKey],
        tie_break: Sequence[SortKey] = (),
        slices: int | None = None,
    ):
        self._columns = rows.columns
        key = F.struct(
            build_sort_key(rows.schema, partition_by).alias("group"),
            build_sort_key(rows.schema, order_by).alias("tie"),
            build_sort_key(rows.schema, tie_break).alias("rest"),
        )
        n_rows = rows.count()
        (self._cuts,) = RangeBoundaries.from_sample(
            rows, [key], slices or _choose_slice_count(rows, n_rows), n_rows
        )
        self._rows = self._with_piece(self._cuts.locate(rows, key, _KEY, _SLICE))
        piece_window = Window.partitionBy(_PIECE, _SLICE, *map(named, partition_by))
        self._by_tie = piece_window.orderBy(*sort_columns(order_by))
        self._by_row = piece_window.orderBy(*sort_columns([*order_by, *tie_break]))

        # Per-piece aggregates, the carry values derived from them, and piece-local window expressions.
        self._summary = _ColumnRegistry("summary")
        self._carry = _ColumnRegistry("carried")
        self._in_rows = _ColumnRegistry("in_rows")
        self._in_ties = _ColumnRegistry("in_ties")
        self._edges: list[DataFrame] = []

    def select(self, *columns: Column | str) -> DataFrame:
        """Select input columns (``"*"`` for all of them) and expressions built from this window."""
        carry_tables = list(self._edges)
        if self._carry.columns:
            summaries = self._split_rows().groupBy(_PIECE).agg(*self._summary.columns)
            carry_tables.append(
                self._located(summaries).select(_PIECE, *self._carry.columns)
            )
        rows = self._rows.repartitionById(len(self._cuts.values) + 1, _SLICE)
        # Apply the more specific ordering first so that both windows share one sort.
        rows = rows.select("*", *self._in_rows.columns).select(
            "*", *self._in_ties.columns
        )
        for carry_table in carry_tables:
            rows = rows.join(F.broadcast(carry_table), _PIECE, "left")
        output_cols = []
        for column in columns:
            is_star = isinstance(column, str) and column == "*"
            output_cols += map(quoted, self._columns) if is_star else [column]
        return rows.select(*output_cols)

    def row_number(self) -> Column:
        """Return the one-based row number within the group."""
        return self._rows_before + self._row_in_piece

    def rank(self) -> Column:
        """Return the one-based rank within the group, with gaps after ties."""
        preceding_ties = self._rows_in(_preceding_window(_GROUP, _TIE))
        return (
            self._rows_before
            - preceding_ties
            + self._in_ties(F.rank().over(self._by_tie))
        )

    def dense_rank(self) -> Column:
        """Return the one-based rank within the group, without gaps after ties."""
        continues_tie = F.col(_CONTINUES)
        n_new_values = self._summary(F.count_distinct(f"{_KEY}.tie")) - continues_tie
        offset = (
            F.coalesce(F.sum(n_new_values).over(_preceding_window(_GROUP)), F.lit(0))
            - continues_tie
        )
        return _null_safe_add(
            self._carry(offset), self._in_ties(F.dense_rank().over(self._by_tie))
        )

    def percent_rank(self) -> Column:
        """Return ``(rank - 1) / (group_size - 1)``, or 0 for a single-row group."""
        return (self.rank() - 1) / F.greatest(self._group_size - 1, F.lit(1))

    def ntile(self, n_buckets: int) -> Column:
        """Return the one-based bucket number, splitting the group into near-equal buckets, larger first."""
        row_index = self.row_number() - 1
        group_size = self._group_size
        bucket_size = _integer_divide(group_size, F.lit(n_buckets))
        remainder = group_size % n_buckets
        large_bucket_index = _integer_divide(row_index, bucket_size + 1)
        small_bucket_index = _integer_divide(
            row_index - remainder, F.greatest(bucket_size, F.lit(1))
        )
        return (F.greatest(large_bucket_index, small_bucket_index) + 1).cast("int")

    def count(
        self, column: str, frame: WindowFrame = WindowFrame.THROUGH_ROW
    ) -> Column:
        """Return the number of non-null values in the frame."""
        return F.coalesce(self.sum(F.isnotnull(column).cast("int"), frame), F.lit(0))

    def sum(self, column: str, frame: WindowFrame = WindowFrame.THROUGH_ROW) -> Column:
        """Return the sum of the non-null values in the frame, or null if there are none."""
        return self._over(frame, F.sum, column, _null_safe_add)

    def mean(self, column: str, frame: WindowFrame = WindowFrame.THROUGH_ROW) -> Column:
        """Return the mean of the non-null values in the frame."""
        return F.try_divide(self.sum(column, frame), self.count(column, frame))

    def min(self, column: str, frame: WindowFrame = WindowFrame.THROUGH_ROW) -> Column:
        """Return the minimum non-null value in the frame."""
        return self._over(frame, F.min, column, F.least)

    def max(self, column: str, frame: WindowFrame = WindowFrame.THROUGH_ROW) -> Column:
        """Return the maximum non-null value in the frame."""
        return self._over(frame, F.max, column, F.greatest)

    def first(self, column: str, frame: WindowFrame = WindowFrame.GROUP) -> Column:
        """Return the first non-null value in the frame."""
        partial_agg = F.min_by(column, F.when(F.isnotnull(column), F.col(_KEY)))
        return self._over(
            frame, lambda v: F.first(v, True), column, F.coalesce, partial_agg
        )

    def last(self, column: str, frame: WindowFrame = WindowFrame.GROUP) -> Column:
        """Return the last non-null value in the frame."""
        partial_agg = F.max_by(column, F.when(F.isnotnull(column), F.col(_KEY)))
        return self._over(
            frame,
            lambda v: F.last(v, True),
            column,
            lambda a, b: F.coalesce(b, a),
            partial_agg,
        )

    def lag(self, column: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier in the group, or null if there is no such row."""
        carry_value = F.get(
            self._beyond(column, offset, earlier=True), offset - self._row_in_piece
        )
        return F.coalesce(
            self._in_rows(F.lag(column, offset).over(self._by_row)), carry_value
        )

    def lead(self, column: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows later in the group, or null if there is no such row."""
        n_following = self._in_rows(
            F.count("*").over(self._by_row.rowsBetween(1, offset))
        )
        index = (offset - 1 - n_following).cast("int")
        carry_value = F.get(self._beyond(column, offset, earlier=False), index)
        return F.coalesce(
            self._in_rows(F.lead(column, offset).over(self._by_row)), carry_value
        )

    def moving_mean(self, column: str, size: int) -> Column:
        """Return the moving average over the current and ``size - 1`` preceding rows, ignoring nulls."""
        frame = self._by_row.rowsBetween(1 - size, 0)
        total, count = (
            self._in_rows(agg_func(column).over(frame)) for agg_func in (F.sum, F.count)
        )
        n_missing = size - self._row_in_piece
        preceding = self._beyond(column, size - 1, earlier=True)
        carry = F.array_compact(F.slice(preceding, 1, n_missing))
        carry_total = F.aggregate(carry, F.lit(0.0), lambda acc, x: acc + x)
        merged_mean = F.try_divide(
            _null_safe_add(carry_total, total),
            _null_safe_add(F.array_size(carry), count),
        )
        return F.when(n_missing > 0, merged_mean).otherwise(
            F.try_divide(total.cast("double"), count)
        )

    @cached_property
    def _row_in_piece(self) -> Column:
        return self._in_rows(F.row_number().over(self._by_row))

    @cached_property
    def _rows_before(self) -> Column:
        return self._rows_in(_preceding_window(_GROUP))

    @cached_property
    def _group_size(self) -> Column:
        local_count = self._in_rows(
            F.count("*").over(self._by_row.rowsBetween(*_UNBOUNDED_FRAME))
        )
        return F.greatest(
            self._rows_in(_ordered_window(_GROUP).rowsBetween(*_UNBOUNDED_FRAME)),
            local_count,
        )

    def _rows_in(self, window: WindowSpec) -> Column:
        return F.coalesce(
            self._carry(F.sum(self._summary(F.count("*"))).over(window)), F.lit(0)
        )

    def _over(
        self,
        frame: WindowFrame,
        agg_func: Callable[[Column | str], Column],
        column: str,
        combine: Callable[[Column, Column], Column],
        partial_agg: Column | None = None,
    ) -> Column:
        """Aggregate ``column`` over ``frame``; ``combine`` merges earlier and later partial results."""
        row_agg = agg_func(column)
        summary_agg = agg_func(
            self._summary(row_agg if partial_agg is None else partial_agg)
        )
        if frame is WindowFrame.GROUP:
            merged_result = self._carry(
                summary_agg.over(_ordered_window(_GROUP).rowsBetween(*_UNBOUNDED_FRAME))
            )
            local_result = self._in_rows(
                row_agg.over(self._by_row.rowsBetween(*_UNBOUNDED_FRAME))
            )
            return F.coalesce(merged_result, local_result)
        preceding_result = self._carry(summary_agg.over(_preceding_window(_GROUP)))
        if frame is WindowFrame.THROUGH_TIES:
            running_result = combine(
                preceding_result, self._in_ties(row_agg.over(self._by_tie))
            )
            following_ties = _ordered_window(_GROUP, _TIE).rowsBetween(
                1, Window.unboundedFollowing
            )
            return combine(
                running_result, self._carry(summary_agg.over(following_ties))
            )
        frame_end = -1 if frame is WindowFrame.BEFORE_ROW else 0
        local_window = self._by_row.rowsBetween(Window.unboundedPreceding, frame_end)
        return combine(preceding_result, self._in_rows(row_agg.over(local_window)))

    def _beyond(self, column: str, count: int, earlier: bool) -> Column:
        """Return the values of the ``count`` rows preceding or following each piece, nearest first."""
        direction = F.desc if earlier else F.asc
        adjacent_window = (
            Window.partitionBy(_GROUP)
            .orderBy(direction(_PIECE))
            .rowsBetween(1, max(count, 1))
        )

        def collect_nearest(edge: Column | str) -> Column:
            return F.slice(
                F.flatten(F.collect_list(edge).over(adjacent_window)), 1, count
            )

        if count <= 1:
            edge_agg = F.max_by if earlier else F.min_by
            return self._carry(
                collect_nearest(self._summary(edge_agg(F.array(column), _KEY)))
            )

        # No aggregate returns the top N rows, so rank and filter. Spark pushes the limit into each task.
        row_number = F.row_number().over(
            Window.partitionBy(_PIECE).orderBy(direction(_KEY))
        )
        sorted_values = F.sort_array(F.collect_list(F.struct("depth", "value")))[
            "value"
        ]
        edges = (
            self._split_rows()
            .select(_PIECE, row_number.alias("depth"), F.array(column).alias("value"))
            .filter(F.col("depth") <= count)
            .groupBy(_PIECE)
            .agg(F.flatten(sorted_values).alias("edge"))
        )
        name = f"_window_edge_{len(self._edges)}"
        self._edges.append(
            self._located(edges).select(_PIECE, collect_nearest("edge").alias(name))
        )
        return F.col(name)

    def _with_piece(self, rows: DataFrame) -> DataFrame:
        key, slice_id = F.col(_KEY), F.col(_SLICE)
        boundaries = {
            "_window_lower": self._cuts.at(slice_id - 1),
            "_window_upper": self._cuts.at(slice_id),
        }
        lower, upper = map(F.col, boundaries)
        in_lower_group = lower["group"] == key["group"]
        in_upper_group = upper["group"] == key["group"]
        piece_offset = (
            F.when(in_lower_group & (lower["tie"] == key["tie"]), _LOWER_TIE)
            .when(in_upper_group & (upper["tie"] == key["tie"]), _UPPER_TIE)
            .when(in_lower_group, _LOWER_GROUP)
            .when(in_upper_group, _UPPER_GROUP)
            .otherwise(_WHOLE_GROUPS)
        )
        return rows.withColumns(boundaries).withColumn(
            _PIECE, slice_id * _PIECES_PER_SLICE + piece_offset
        )

    def _split_rows(self) -> DataFrame:
        """Return the rows of groups that may span multiple pieces."""
        if not self._cuts.values:
            return self._rows.limit(0)
        piece_id = F.col(_PIECE)
        # Filter with explode: a pushed-down predicate would repeat the slice search for each reference.
        split_piece_ids = F.when(
            piece_id % _PIECES_PER_SLICE != _WHOLE_GROUPS, F.array(piece_id)
        )
        return self._rows.withColumn(_PIECE, F.explode(split_piece_ids))

    def _located(self, pieces: DataFrame) -> DataFrame:
        """Add each piece's group key, tie key and a 0/1 flag for whether it continues an earlier tie."""
        piece_id = F.col(_PIECE)
        boundary = self._cuts.at(
            _integer_divide(piece_id - _UPPER_GROUP, F.lit(_PIECES_PER_SLICE)).cast(
                "int"
            )
        )
        is_tie_piece = (piece_id % _PIECES_PER_SLICE).isin(_LOWER_TIE, _UPPER_TIE)
        tie_key = F.struct(
            F.when(is_tie_piece, boundary["tie"]), F.when(~is_tie_piece, piece_id)
        )
        continues_tie = F.count("*").over(_preceding_window(_GROUP, _TIE)) > 0
        keyed_pieces = pieces.withColumns({_GROUP: boundary["group"], _TIE: tie_key})
        return keyed_pieces.withColumn(_CONTINUES, continues_tie.cast("int"))


def _choose_slice_count(rows: DataFrame, n_rows: int) -> int:
    """Choose one slice per core, unless that would make the slices too small or too large."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, n_rows // MIN_SLICE_ROWS), n_rows // MAX_SLICE_ROWS)


def _ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_PIECE)


def _preceding_window(*keys: str) -> WindowSpec:
    return _ordered_window(*keys).rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls. The result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
