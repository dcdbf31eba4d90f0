"""Top-N selection and global ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.ordered import WindowMeasure, RowNumber, in_order


def ranking_order(measure_col: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return the report sort order: measure descending, then tiebreakers ascending, nulls last."""
    return [F.desc(measure_col), *map(F.asc_nulls_last, tiebreakers)]


def top_n(
    df: DataFrame, limit: int, measure_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Each task keeps only its local top N."""
    order_by = ranking_order(measure_col, tiebreakers)
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("rank")
    return df.orderBy(*order_by).limit(limit).select(rank, "*")


def top_n_per_group(
    df: DataFrame, limit: int, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``rank``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so any group size is safe.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def rank_all(
    df: DataFrame, measure_col: str, tiebreaker: str, **measures: WindowMeasure
) -> DataFrame:
    """Add a global bigint ``rank`` and any extra ``measures``, by descending ``measure_col``.

    ``measure_col`` must be non-null. The input does not need to fit in a single task.
    """
    order_by = [-F.col(measure_col), F.isnull(tiebreaker), tiebreaker]
    return in_order(df, [], order_by, rank=RowNumber(), **measures)
