"""Skew-aware window functions: running aggregates, lag and lead over groups of any size.

``Window.partitionBy("user_id")`` sorts each account in one task, which becomes a straggler when
an account holds a third of the book, and an unpartitioned window is worse. This module divides
skewed groups into contiguous splits. Each split is windowed independently, then combined with
carry-over values from the other splits, computed from a summary with one row per split. The rows
are shuffled once, and the result matches that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loanbook.functions.columns import to_column, count_at_most
from loanbook.functions.money import zero_if_null
from loanbook.operators.skew import group_hash, find_skewed_groups, group_sort_key

SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated per split and then merged.

    ``over`` applies it to a window of either rows or split summaries. ``summarise`` reduces
    a split to one value, given the value and the sort key. ``combine`` merges the result
    within a split with the carry-over from the other splits.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over all preceding rows in the group; 0 if there are no non-null values."""
    return _aggregate_preceding_rows(
        value, F.sum, lambda local, carry: zero_if_null(local) + zero_if_null(carry)
    )


def count_before() -> WindowMeasure:
    """Count the preceding rows in the group."""
    return sum_before(F.lit(1))


def min_before(value: Column | str) -> WindowMeasure:
    """Compute the minimum non-null value over all preceding rows in the group."""
    return _aggregate_preceding_rows(value, F.min, F.least)


def max_before(value: Column | str) -> WindowMeasure:
    """Compute the maximum non-null value over all preceding rows in the group."""
    return _aggregate_preceding_rows(value, F.max, F.greatest)


def previous_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the previous row (lag); null on the group's first row."""
    return WindowMeasure(
        F.struct(*columns), lambda row, w: F.lag(row).over(w), F.max_by, F.coalesce
    )


def next_row(*columns: str) -> WindowMeasure:
    """Get a struct of ``columns`` from the next row (lead); null on the group's last row."""
    return WindowMeasure(
        F.struct(*columns), lambda row, w: F.lead(row).over(w), F.min_by, F.coalesce
    )


def _aggregate_preceding_rows(
    value: Column | str, aggregate: Callable, combine: Callable
) -> WindowMeasure:
    def over(col: Column, window: WindowSpec) -> Column:
        return aggregate(col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return WindowMeasure(to_column(value), over, lambda col, _: aggregate(col), combine)


class SkewAwareWindow:
    """A window specification with split points for skewed groups.

    ``by`` may be empty for a global ordering. ``order`` is ascending with nulls first, and must be
    unique within each group. ``probe`` is sampled for split points; it can be any table with a
    similar distribution of these columns, such as a feed before deduplication.
    """

    def __init__(
        self, probe: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> None:
        self._by, self._order = list(by), list(order)
        skewed_groups = find_skewed_groups(probe, by, order)
        self._is_hot = group_hash(by).isin(list(skewed_groups))
        self._piece = F.lit(0)
        if split_points := [
            point for points in skewed_groups.values() for point in points
        ]:
            sort_key = group_sort_key(by, order)
            array_type = ArrayType(probe.select(sort_key).schema[0].dataType)
            boundaries = F.sort_array(
                F.from_json(F.lit(f"[{','.join(split_points)}]"), array_type)
            )
            split_index = count_at_most(boundaries, len(split_points), sort_key)
            self._piece = F.when(self._is_hot, split_index).otherwise(0)

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure.

        The result also has a ``_piece`` column. Keeping it lets a later scan of the result with
        this window reuse the partitioning instead of shuffling again.
        """
        if SPLIT_COLUMN not in df.columns:
            df = df.withColumn(SPLIT_COLUMN, self._piece)
        window = Window.partitionBy(*self._by, SPLIT_COLUMN).orderBy(*self._order)
        local = df.withColumns(
            {name: m.over(m.value, window) for name, m in measures.items()}
        )
        # Safe to broadcast: fewer than two rows per split point, and split points are capped.
        carry = F.broadcast(self._carried(df, measures))
        combined = {
            name: m.combine(F.col(name), F.col("_carried")[name])
            for name, m in measures.items()
        }
        joined = local.join(
            carry, F.struct(*self._by, SPLIT_COLUMN) == F.col("_into"), "left"
        )
        return joined.withColumns(combined).drop("_into", "_carried")

    def _carried(self, df: DataFrame, measures: dict[str, WindowMeasure]) -> DataFrame:
        """For each split of a skewed group, compute the carry-over from its other splits."""
        sort_key = F.struct(*self._order)
        window = Window.partitionBy(*self._by).orderBy(SPLIT_COLUMN)
        summaries = [
            m.summarise(m.value, sort_key).alias(name) for name, m in measures.items()
        ]
        carry_cols = [
            m.over(F.col(name), window).alias(name) for name, m in measures.items()
        ]
        return (
            df.filter(self._is_hot)
            .groupBy(*self._by, SPLIT_COLUMN)
            .agg(*summaries)
            .select(
                F.struct(*self._by, SPLIT_COLUMN).alias("_into"),
                F.struct(*carry_cols).alias("_carried"),
            )
        )


def scan(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add each measure over groups ``by`` sorted by ``order``; see :class:`SkewAwareWindow`."""
    return SkewAwareWindow(df, by, order).scan(df, **measures).drop(SPLIT_COLUMN)
