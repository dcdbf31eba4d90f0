"""Partition sizing based on the number of rows each task holds in memory.

Adaptive query execution (AQE) sizes tasks by compressed input bytes. A stage that multiplies its
rows, or buffers them in several sorts and hash tables at once, needs many times that much memory.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.tillworks.taskRows"
DEFAULT_TASK_ROWS = 500_000

MAX_TASKS = 100_000


def estimate_task_count(spark: SparkSession, rows_in_memory: float) -> int:
    """Return the number of tasks needed for this many rows, capped at ``MAX_TASKS``."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return min(ceil(rows_in_memory / rows_per_task), MAX_TASKS)


def spread(df: DataFrame, key_cols: Sequence[str], rows_in_memory: float) -> DataFrame:
    """Repartition by key for a stage that holds about ``rows_in_memory`` rows across all tasks.

    Downstream aggregates, windows and joins on the key need no further shuffle. AQE chooses the
    partition count only when one task per core is enough.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(spark, rows_in_memory)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*key_cols)
    return df.repartition(
        max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *key_cols
    )
