"""Skew-tolerant joins for data where one join key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from a
shuffle, nothing downstream relies on the join's partitioning, and the skewed side is not the
nullable side of an outer join. Joining to an aggregate on the same key violates the first
condition, and aggregating on it after the join violates the second. These joins satisfy all three.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.keys import all_not_null, union_all


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    ``how`` is inner, left, left_semi or left_anti, and ``where`` is an additional join condition.
    Keys are compared with null-safe equality, which partitions differently from any aggregate and
    so gives the join its own shuffles. Spark still broadcasts the lookup if it is small enough.

    Do not chain two of these joins on the same key, as they would share the same shuffles.
    """
    if not nulls_match:
        lookup = lookup.filter(all_not_null(*on))
        if how in ("inner", "left_semi"):
            df = df.filter(all_not_null(*on))
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def find_new_rows(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the much larger ``existing`` table. Reads ``df`` twice.

    A plain anti join would shuffle the whole table, so it is first semi-joined to the incoming
    keys, which Spark broadcasts if there are few enough.
    """
    matched_keys = existing.select(*key_cols).join(
        df.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )
    return join_lookup(df, matched_keys, key_cols, "left_anti")


def left_join_many(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join a DataFrame with unique keys to a possibly skewed one. Reads both sides twice."""
    unmatched = left.join(right.select(*on).distinct(), list(on), "left_anti")
    return union_all([unmatched, join_lookup(right, left, on)])
