"""Shared helpers for embedding operators: deduplication, validation and matrix conversion."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping the greatest when ordered by ``columns``."""
    by_id = df.filter(F.col("vec_id").isNotNull()).groupBy("vec_id")
    return by_id.agg(F.max(F.struct(*columns)).alias("row")).select("vec_id", "row.*")


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its elements are non-null and finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert lists to matrix rows, zero-padded to the longest list and at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
