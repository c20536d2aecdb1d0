"""Grouped counts and sums, maintained incrementally from a table's change feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sluice.functions.names import named, quoted
from sluice.session import cached
from sluice.sources.formats import write_options
from sluice.tables.history import UPDATE_BEFORE, VersionedTable
from sluice.tables.merge import NEW, OLD, match_target_rows
from sluice.tables.table import CONTROL_FOLDER, Table

_GROUP_COLUMN = "_group"

# Store sums as decimals so that retracting a value leaves no rounding error.
_EXACT_VALUE = "decimal(34, 15)"
_EXACT_SUM = "decimal(37, 15)"


class IncrementalSummary:
    """Maintains row counts and ``sums`` of a versioned table, grouped by ``keys``, in ``table``.

    ``sums`` maps each output column name to the source column to sum. Null keys also form groups.
    """

    def __init__(
        self,
        source: VersionedTable,
        table: Table,
        keys: Sequence[str],
        sums: Mapping[str, str],
    ):
        self._source = source
        self._table = table
        self._keys = list(keys)
        self._sums = dict(sums)

    @property
    def applied_version(self) -> int | None:
        """The source version that the summary reflects, or None before the first refresh."""
        self._table.recover()
        return max(
            (
                int(marker.name)
                for marker in (self._table.control / "applied").children()
            ),
            default=None,
        )

    def refresh(self) -> None:
        """Apply new source changes. The first refresh starts from a snapshot of the oldest version."""
        source = self._source
        applied = self.applied_version
        if applied is None:
            applied = source.oldest_version
            self._apply(
                source.as_of(applied).withColumn("version", F.lit(applied)),
                F.lit(1),
                applied,
            )
        if applied < (latest := source.latest_version):
            sign = F.when(F.col("change_type") == UPDATE_BEFORE, -1).otherwise(1)
            self._apply(source.changes(applied + 1, latest), sign, latest)

    def read(self) -> DataFrame:
        """Return each group's keys, ``n_rows``, sums (null if all inputs are) and last ``changed_in`` version."""

        def finalize_sum(name: str, column: str) -> Column:
            exact_sum = named(f"{name}_exact")
            if isinstance(self._source.table.schema[column].dataType, IntegralType):
                value = exact_sum.cast("bigint")
            else:
                has_overflow = named(f"{name}_n_outsized") > 0
                value = exact_sum + F.when(
                    has_overflow, named(f"{name}_outsized")
                ).otherwise(0.0)
            return F.when(named(f"{name}_n") > 0, value).alias(name)

        totals = (finalize_sum(name, column) for name, column in self._sums.items())
        return self._table.read().select(
            *map(named, self._keys), "n_rows", *totals, "changed_in"
        )

    def _apply(self, changes_df: DataFrame, sign: Column, version: int) -> None:
        """Merge signed changes into the group aggregates, and record ``version`` in the same commit."""
        table = self._table
        keys = [*map(named, self._keys)]
        aggregates = self._addends(sign)
        deltas = changes_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            F.max("version").alias("changed_in"),
        )
        group_key = F.to_json(F.struct(*keys), write_options("json"))
        deltas = table.conform(deltas.withColumn(_GROUP_COLUMN, group_key))
        staged, merged_row = None, F.col(NEW)
        for name in aggregates:
            total = (F.col(OLD)[name] + F.col(NEW)[name]).cast(
                deltas.schema[name].dataType
            )
            merged_row = merged_row.withField(
                quoted(name), F.coalesce(total, F.col(NEW)[name])
            )
        with cached(deltas.select(_GROUP_COLUMN, F.struct("*").alias(NEW))) as updates:
            for match in match_target_rows(table, updates, [_GROUP_COLUMN]):
                non_empty_groups = match.rewritten(merged_row).filter("n_rows > 0")
                staged = table.stage(
                    non_empty_groups, replaces=match.files, into=staged
                )
        (staged / CONTROL_FOLDER / "applied" / str(version)).make_folder()
        table.commit(staged)

    def _addends(self, sign: Column) -> dict[str, Column]:
        """Build the additive aggregates to store. Values that do not fit the decimal type are summed as doubles."""

        def signed_sum(value: Column) -> Column:
            return F.coalesce(
                F.sum(F.when(sign > 0, value).otherwise(-value)), F.lit(0)
            )

        aggregates = {"n_rows": F.sum(sign)}
        for name, column in self._sums.items():
            exact_value = named(column).try_cast(_EXACT_VALUE)
            overflow_value = F.when(exact_value.isNull(), named(column).cast("double"))
            aggregates |= {
                f"{name}_n": signed_sum(named(column).isNotNull().cast("int")),
                f"{name}_exact": signed_sum(exact_value).cast(_EXACT_SUM),
                f"{name}_n_outsized": signed_sum(
                    overflow_value.isNotNull().cast("int")
                ),
                f"{name}_outsized": signed_sum(overflow_value),
            }
        return aggregates
