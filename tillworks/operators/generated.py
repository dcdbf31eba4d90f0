"""Generate rows from literals or numeric ranges."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_BLOCK_SIZE = 10_000


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a DataFrame of literals. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    row_array = F.array(*(F.struct(*map(F.lit, row)).cast(row_type) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(row_array.cast(ArrayType(row_type)))
    )


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Explode each row over ``start`` to ``end`` inclusive, in blocks to limit array size."""
    block_start = F.col("_start")
    block_starts = F.sequence(start.cast("bigint"), end, F.lit(_BLOCK_SIZE))
    block_values = F.sequence(block_start, F.least(end, block_start + _BLOCK_SIZE - 1))
    blocks = df.filter(start <= end).withColumn("_start", F.explode(block_starts))
    return blocks.withColumn(output_col, F.explode(block_values)).drop("_start")
