"""Primary key helpers: null key checks and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_not_null(*columns: Column | str) -> Column:
    """Return a predicate that no column is null. Unlike ``dropna``, it is pushed down to scans."""
    return reduce(and_, map(F.isnotnull, columns))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls rank lowest.

    Spark reduces each task's rows to the top row per key before the shuffle, so even a heavily
    duplicated key shuffles only one row per task.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_by))
    latest = df.withColumn("_place", F.row_number().over(window)).filter("_place = 1")
    return latest.select(
        *key_cols, *(exact_column(name) for name in df.columns if name not in key_cols)
    )
