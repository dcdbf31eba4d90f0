"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.keys import all_not_null
from tillworks.operators.ordered import GroupSum, RunningSum, in_order
from tillworks.storage.scratch import materialize


def compute_exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with a column for each named quantile of its non-null values.

    Uses the nearest-rank method: quantile q of n ascending values is at 1-based rank ceil(q * n).
    Duplicate values are aggregated before sorting, and no task has to hold a whole group.
    """
    counts_df = materialize(
        df.filter(all_not_null(value_col)).groupBy(*group_by, value_col).count()
    )
    cumulative_df = in_order(
        counts_df,
        group_by,
        [value_col],
        _seen=RunningSum("count"),
        _all=GroupSum("count"),
    )

    def build_quantile_expr(quantile: Fraction) -> Column:
        reaches_rank = (
            F.col("_seen") * quantile.denominator >= F.col("_all") * quantile.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return cumulative_df.groupBy(*group_by).agg(
        *(
            build_quantile_expr(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )
