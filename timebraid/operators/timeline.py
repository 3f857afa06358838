"""Skew-resistant running aggregates per key.

``Window.partitionBy(key)`` sorts each key in a single task, and an unpartitioned window sorts the
whole table in one. A ``Timeline`` evaluates the window within each slice of a key instead. Each slice
of a hot key is also reduced to a partial aggregate. These are passed to the other slices as boundary
rows that sort before a slice's first row and after its last, so no join or broadcast is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from timebraid.operators.slicing import (
    SLICE_COLUMN,
    slice_key_hash,
    slice_hot_keys,
    slice_number,
)

_SLICE_EDGE_COLUMN = "_slice_edge"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a key's rows up to and including the current row.

    Nulls are ignored. The result is null if there are no non-null values.
    """

    kind: Literal["sum", "min", "max", "closest"]
    value: Column | str
    inclusive: bool = True
    ahead: bool = False

    @property
    def column(self) -> Column:
        """The input value as a Column."""
        return col(self.value) if isinstance(self.value, str) else self.value

    def before(self) -> RunningAggregate:
        """Return a copy that aggregates the rows strictly before the current row."""
        return replace(self, inclusive=False, ahead=False)

    def after(self) -> RunningAggregate:
        """Return a copy that aggregates the rows strictly after the current row."""
        return replace(self, inclusive=False, ahead=True)

    def of(self, value: Column | str) -> RunningAggregate:
        """Return a copy that aggregates ``value`` instead."""
        return replace(self, value=value)

    def merge(self, nearer: Column, farther: Column) -> Column:
        """Merge the partial aggregates of two row ranges, where ``nearer`` is closer to the current row."""
        match self.kind:
            case "sum":
                return coalesce(nearer + farther, nearer, farther)
            case "min":
                return least(nearer, farther)
            case "max":
                return greatest(nearer, farther)
            case "closest":
                return coalesce(nearer, farther)

    def over(self, keys: Sequence[Column | str], order_by: Sequence[str]) -> Column:
        """Build the window expression. Lookahead sorts descending so the frame is evaluated in linear time."""
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(desc if self.ahead else asc, order_by))
            .rowsBetween(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )
        if self.kind == "closest":
            return last(self.value, ignorenulls=True).over(window)
        return self.whole(order_by).over(window)

    def whole(self, order_by: Sequence[str]) -> Column:
        """Build the group aggregate that reduces a range of rows to its partial result."""
        if self.kind == "closest":
            sort_key = when(isnotnull(self.value), struct(*order_by))
            return (min_by if self.ahead else max_by)(self.value, sort_key)
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](self.value)


def sum_of(value: Column | str) -> RunningAggregate:
    """Return a running sum of ``value``."""
    return RunningAggregate("sum", value)


def count_of(condition: Column | None = None) -> RunningAggregate:
    """Return a running count of rows matching ``condition`` (all rows by default); null if there are none."""
    return sum_of(lit(1) if condition is None else when(condition, 1))


def min_of(value: Column | str) -> RunningAggregate:
    """Return a running minimum of ``value``."""
    return RunningAggregate("min", value)


def max_of(value: Column | str) -> RunningAggregate:
    """Return a running maximum of ``value``."""
    return RunningAggregate("max", value)


def closest(value: Column | str) -> RunningAggregate:
    """Return an aggregate that selects the non-null ``value`` nearest to the current row."""
    return RunningAggregate("closest", value)


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows ordered within each key. Chained operations reuse the same sample."""

    sliced: DataFrame
    is_hot: Column
    hot_slices: int
    tasks: int | None
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Create a timeline that orders ``df`` within ``keys``, or globally if ``keys`` is empty.

        ``order_by`` lists time or integer columns, sorted nulls first, that uniquely identify a row within a key.
        ``df`` is sampled here and read again later, so stage it first if it is expensive to compute.
        """
        return cls(*slice_hot_keys(df, keys, order_by), tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    def rows_with_slice(self, col_name: str) -> DataFrame:
        """Return the rows with their slice number in ``col_name``. The number is 0 for unsplit keys."""
        return self.sliced.withColumn(col_name, slice_number(col(SLICE_COLUMN))).drop(
            SLICE_COLUMN
        )

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_running(self, **aggregates: RunningAggregate) -> Timeline:
        """Add running aggregates as new columns."""
        order_by = [_SLICE_EDGE_COLUMN, *self.order]
        df = self.sliced.withColumns(
            {_SLICE_EDGE_COLUMN: lit(0)}
            | {name: agg.column for name, agg in aggregates.items()}
        )
        if self.hot_slices > 1:
            df = df.unionByName(self._edges(aggregates), allowMissingColumns=True)
        # Put the slice id first so the sort mostly compares integers instead of keys.
        partition_cols = (SLICE_COLUMN, *self.keys)
        if self.tasks:
            df = df.repartition(self.tasks, *partition_cols)
        result_df = df.withColumns(
            {
                name: agg.of(name).over(partition_cols, order_by)
                for name, agg in aggregates.items()
            }
        )
        # With no boundary rows to union, later steps can reuse the existing partitioning.
        num_tasks = self.tasks if self.hot_slices > 1 else None
        return replace(
            self,
            sliced=result_df.where(col(_SLICE_EDGE_COLUMN) == 0).drop(
                _SLICE_EDGE_COLUMN
            ),
            tasks=num_tasks,
        )

    def _edges(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Build two boundary rows per hot-key slice: one aggregating all earlier slices, one all later slices."""
        partials_df = (
            self.sliced.where(self.is_hot)
            .groupBy(SLICE_COLUMN, *self.keys)
            .agg(
                *(agg.whole(self.order).alias(name) for name, agg in aggregates.items())
            )
        )
        partition_cols = (slice_key_hash(col(SLICE_COLUMN)), *self.keys)
        cumulative_df = partials_df.withColumns(
            {
                name: replace(agg, value=name, inclusive=False).over(
                    partition_cols, [SLICE_COLUMN]
                )
                for name, agg in aggregates.items()
            }
        )
        edge = col(_SLICE_EDGE_COLUMN)
        return cumulative_df.withColumn(
            _SLICE_EDGE_COLUMN, explode(lit([-1, 1]))
        ).withColumns(
            {
                name: when(edge == (1 if agg.ahead else -1), col(name))
                for name, agg in aggregates.items()
            }
        )
