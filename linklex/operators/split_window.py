"""Running aggregates over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from linklex.scratch import materialize
from linklex.sizing import choose_partition_count

_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP_COLUMN = "_whole_table"


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
)
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)


class SplitWindow:
    """Replacement for ``Window.partitionBy(group).orderBy(order)`` for groups of unbounded size.

    The table is range-partitioned into equal-sized slices, so a large group spans many tasks. Each
    running value combines the window aggregate within its slice with the carry from earlier slices.
    Group columns must not be null, and ``order`` must leave no ties within a group.
    """

    def __init__(self, order: Sequence[str | Column], group: Sequence[str] = ()):
        self._order = list(order)
        self._group = list(group) or [_GLOBAL_GROUP_COLUMN]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to a slice, materializing so that retries cannot move the boundaries."""
        if self._group == [_GLOBAL_GROUP_COLUMN]:
            df = df.withColumn(_GLOBAL_GROUP_COLUMN, lit(True))
        partitioned = df.repartitionByRange(*self._group, *self._order)
        return materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()))

    def fold_preceding(
        self, sliced: DataFrame, agg: MergeableAggregate, **values: Column
    ) -> DataFrame:
        """Add a column per named value that aggregates it over the group's preceding rows."""
        slice_key = [*self._group, _SLICE_COLUMN]
        frame = (Window.unboundedPreceding, -1)
        preceding_rows = (
            Window.partitionBy(*slice_key).orderBy(*self._order).rowsBetween(*frame)
        )
        preceding_slices = (
            Window.partitionBy(*self._group).orderBy(_SLICE_COLUMN).rowsBetween(*frame)
        )
        totals = [agg.aggregate(value).alias(name) for name, value in values.items()]
        carry_cols = [
            agg.aggregate(col(name)).over(preceding_slices).alias(name)
            for name in values
        ]
        # A slice boundary splits at most one group, so there are fewer carry rows than slices.
        carries = (
            self._at_the_cuts(sliced)
            .groupBy(*slice_key)
            .agg(*totals)
            .withColumn("_continued", count("*").over(preceding_slices) > 0)
            .withColumn("_carry", struct(*carry_cols))
            .filter("_continued")
            .select(*slice_key, "_carry")
        )
        within_slice = {
            name: agg.aggregate(value).over(preceding_rows)
            for name, value in values.items()
        }
        combined = {
            name: agg.combine(col("_carry")[name], col(name)) for name in values
        }
        return (
            sliced.repartitionById(choose_partition_count(sliced), _SLICE_COLUMN)
            .withColumns(within_slice)
            .join(broadcast(carries), slice_key, "left")
            .withColumns(combined)
            .select(*sliced.columns, *values)
        )

    def _at_the_cuts(self, sliced: DataFrame) -> DataFrame:
        """Filter to each slice's first and last group, the only ones that can cross a boundary."""
        if self._group == [_GLOBAL_GROUP_COLUMN]:
            return sliced
        group = struct(*self._group)
        bounds = sliced.groupBy(_SLICE_COLUMN).agg(
            array(F.min(group), F.max(group)).alias("_ends")
        )
        boundary_groups = broadcast(bounds.select(_SLICE_COLUMN, inline("_ends")))
        return sliced.join(boundary_groups, [*self._group, _SLICE_COLUMN], "left_semi")

    @staticmethod
    def finish(sliced: DataFrame) -> DataFrame:
        """Drop the columns that ``split`` added."""
        return sliced.drop(_SLICE_COLUMN, _GLOBAL_GROUP_COLUMN)
