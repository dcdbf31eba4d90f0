"""Join strings to matching prefix rules using a sort-merge range join.

In byte order, the strings sharing a prefix form an interval, and any two such intervals are nested
or disjoint. A sweep line over the sorted interval endpoints and lookup keys pushes each rule at its
interval's start and pops it at the end, so the stack always holds exactly the matching rules. Uses
only built-in DataFrame operations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.rows import wrap_rows, unwrap_rows
from tillworks.operators.keys import union_all
from tillworks.storage.scratch import materialize

PUSH, LOOK, POP = 1, 0, -1

# This byte never occurs in UTF-8, so prefix + sentinel sorts after every string with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def with_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``stack`` of every ``rule`` whose ``key`` is a prefix of the row's key, shortest first.

    Keys must be non-null and unique within each table. Both tables can be arbitrarily large: they
    are range-partitioned by key, and each partition (``slice``) is swept independently, starting
    with the rules still open from earlier partitions.
    """
    key = F.col("key").cast("binary")
    step = F.col("step")
    endpoints = F.array(
        F.struct(key.alias("position"), F.lit(PUSH).alias("step")),
        F.struct(
            F.concat(key, F.lit(_MAX_KEY_SENTINEL)).alias("position"),
            F.lit(POP).alias("step"),
        ),
    )
    lookups = wrap_rows(df, position=key, step=F.lit(LOOK))
    events = union_all([lookups, rules.select("key", "rule", F.inline(endpoints))])
    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned = events.repartitionByRange("position").withColumn(
        "slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    events = union_all(
        [
            materialized,
            _replicate_rules_across_slices(materialized.filter(step != LOOK)),
        ]
    )

    window = Window.partitionBy("slice").orderBy("position", step.desc())
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = F.sum(step).over(running_window).cast("int").alias("height")
    max_depth = (
        events.filter(step != LOOK).select(depth).agg(F.max("height")).first()[0] or 1
    )
    push_depth = F.when(step == PUSH, F.col("height"))
    stack_entries = (
        F.last(F.when(push_depth == level, F.col("rule")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    )
    with_stack = events.select("*", depth).withColumn(
        "stack", F.slice(F.array(*stack_entries), 1, "height")
    )
    return unwrap_rows(with_stack.filter(step == LOOK), stack=F.col("stack"))


def _replicate_rules_across_slices(endpoints: DataFrame) -> DataFrame:
    """Emit an extra push event for each rule in every later slice that its interval spans."""
    first_slice = F.col("first")
    last_slice = F.col("last")
    slice_ranges = endpoints.groupBy("key", "rule").agg(
        F.min("slice").alias("first"), F.max("slice").alias("last")
    )
    return slice_ranges.filter(first_slice < last_slice).select(
        "rule",
        F.col("key").cast("binary").alias("position"),
        F.lit(PUSH).alias("step"),
        F.explode(F.sequence(first_slice + 1, last_slice)).alias("slice"),
    )
