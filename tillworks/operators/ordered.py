"""Skew-tolerant window functions.

Spark processes each window partition in a single task. Here, groups that are too large for one task
are range-partitioned into slices of consecutive rows. The window is evaluated within each slice and
combined with a small broadcast table of carry values from the group's other slices.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.operators.joins import join_lookup
from tillworks.operators.skew import SkewSplit, get_slice_rows
from tillworks.operators.tasks import spread
from tillworks.storage.scratch import materialize, materialize_with_metric

# Together with ``skew.MAX_LARGE_GROUPS``, this bounds the size of the broadcast carry table.
MAX_SLICES = 20_000

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class WindowMeasure(ABC):
    """A window function that can be computed per slice and combined across a group's slices."""

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one slice, used to compute the carry values."""

    @abstractmethod
    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        """Compute a slice's carry value from the summaries of the group's other slices."""

    @abstractmethod
    def result(self, rows: WindowSpec, carry_value: Column) -> Column:
        """Compute the result for a row. ``carry_value`` is null if nothing carries over."""


class Lag(WindowMeasure):
    """The value in the previous row, or null for a group's first row."""

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.lag(summary).over(slices)

    def result(self, rows: WindowSpec, carry_value: Column) -> Column:
        has_previous_row = F.lag(F.lit(True)).over(rows)
        return F.when(has_previous_row, F.lag(self.value).over(rows)).otherwise(
            carry_value
        )


class Lead(WindowMeasure):
    """The value in the next row, or null for a group's last row."""

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.lead(summary).over(slices)

    def result(self, rows: WindowSpec, carry_value: Column) -> Column:
        has_next_row = F.lead(F.lit(True)).over(rows)
        return F.when(has_next_row, F.lead(self.value).over(rows)).otherwise(
            carry_value
        )


class PrecedingMax(WindowMeasure):
    """The maximum value over all preceding rows, or null if there is none."""

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.max(summary).over(slices.rowsBetween(_START, -1))

    def result(self, rows: WindowSpec, carry_value: Column) -> Column:
        return F.greatest(
            F.max(self.value).over(rows.rowsBetween(_START, -1)), carry_value
        )


class RunningSum(WindowMeasure):
    """The cumulative sum of a non-null value, including the current row."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.sum(summary).over(slices.rowsBetween(_START, -1))

    def result(self, rows: WindowSpec, carry_value: Column) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(_START, 0)) + F.coalesce(
            carry_value, F.lit(0)
        )


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self) -> None:
        super().__init__(F.lit(1))


class GroupSum(WindowMeasure):
    """The sum of a non-null value over the whole group."""

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.sum(summary).over(slices.rowsBetween(_START, _END)) - summary

    def result(self, rows: WindowSpec, carry_value: Column) -> Column:
        slice_sum = F.sum(self.value).over(rows.rowsBetween(_START, _END))
        return slice_sum + F.coalesce(carry_value, F.lit(0))


def in_order(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each window measure, evaluated per group in ascending order.

    ``order_by`` must be unique within a group. Nulls sort first; negate a numeric column to sort
    descending. Null keys form their own group, and an empty ``group_by`` puts all rows in one
    group. Grouped input is scanned several times, so ``materialize`` it if it is costly to compute.
    """
    window_args = {"group_by": group_by, "order_by": order_by, "measures": measures}
    apply_grouped = partial(_apply_group_windows, **window_args)
    apply_sliced = partial(_apply_sliced_windows, **window_args)
    if group_by:
        split = SkewSplit.of(rows, group_by)
        return split.apply(
            rows,
            lambda df: apply_grouped(split.gathered(df)),
            partial(apply_sliced, slices=split.slices),
        )
    rows, slices = materialize_with_metric(
        rows, F.count("*") / get_slice_rows(rows.sparkSession)
    )
    return apply_sliced(rows, slices=slices) if slices > 1 else apply_grouped(rows)


def _apply_group_windows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    group_window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumns(
        {
            name: measure.result(group_window, F.lit(None))
            for name, measure in measures.items()
        }
    )


def _apply_sliced_windows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
    slices: float,
) -> DataFrame:
    # Range boundaries are resampled on every evaluation, so materialize to keep slice IDs stable.
    partitioned_df = rows.repartitionByRange(
        min(ceil(slices), MAX_SLICES), *group_by, *order_by
    )
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))

    sort_key = F.struct(*order_by)
    slice_key = [*group_by, "_slice"]
    summaries = F.struct(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    carry_window = Window.partitionBy(*group_by).orderBy("_slice")
    carry_cols = (
        measure.carry(F.col("summary")[name], carry_window).alias(name)
        for name, measure in measures.items()
    )
    carry_df = (
        sliced_df.groupBy(*slice_key)
        .agg(summaries.alias("summary"))
        .select(*slice_key, F.struct(*carry_cols).alias("_carried"))
    )

    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    result_cols = {
        name: measure.result(slice_window, F.col("_carried")[name])
        for name, measure in measures.items()
    }
    by_slice_df = spread(
        sliced_df, slice_key, slices * get_slice_rows(rows.sparkSession)
    )
    joined_df = join_lookup(
        by_slice_df, F.broadcast(carry_df), slice_key, nulls_match=True
    )
    return joined_df.withColumns(result_cols).drop("_slice", "_carried")
