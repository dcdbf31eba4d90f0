"""Incremental aggregate maintenance based on the changes produced by a merge.

A change is a row with a ``weight``: -1 retracts an existing row, and +1 adds an updated or inserted
row. The delta of any count or sum over the table is the same aggregate over the weighted changes.
Merging a row a second time has no net effect, so totals committed atomically with their source
table are idempotent under replay.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.keys import union_all
from tillworks.storage.table import DELETED, Table

WEIGHT = "weight"


def compute_pending_changes(
    table: Table, source_df: DataFrame, found: DataFrame | None = None
) -> DataFrame:
    """Return the weighted changes that merging ``source_df`` would produce, with its columns.

    Pass ``found``, a previous lookup covering all source keys, to avoid re-reading the table.
    """
    candidates = source_df.withColumn("_stored", F.lit(False))
    if table.segments:
        if found is None:
            found = table.lookup(source_df.select(*table.key), exact=False)
        candidates = union_all([candidates, found.withColumn("_stored", F.lit(True))])
    row = F.struct(*source_df.columns)
    is_stored = F.col("_stored")
    row_versions = candidates.groupBy(*table.key).agg(
        F.first(F.when(is_stored, row), ignorenulls=True).alias("old"),
        F.max_by(F.when(~is_stored, row), F.struct(*table.order, is_stored)).alias(
            "new"
        ),
    )
    old, new = F.col("old"), F.col("new")
    change_pair = F.array(
        old.withField(WEIGHT, F.lit(-1)), new.withField(WEIGHT, F.lit(1))
    )
    return row_versions.filter(new.isNotNull()).select(
        F.inline(F.array_compact(change_pair))
    )


def apply_changes(table: Table, changes: DataFrame) -> Table:
    """Upsert the positive-weight rows of ``changes`` and return the new snapshot."""
    return table.put(changes.filter(F.col(WEIGHT) > 0).drop(WEIGHT))


def add_to_totals(
    totals: Table, increments: DataFrame, count: str, found: DataFrame | None = None
) -> Table:
    """Add the increments to the totals by key, deleting keys whose ``count`` column drops to 0.

    Every non-key column of ``increments`` is summed and keeps its data type. Pass ``found``, a
    previous lookup covering all incremented keys, to avoid re-reading the table.
    """
    measures = [field for field in increments.schema if field.name not in totals.key]
    combined = increments.withColumn("_moved", F.lit(True))
    if totals.segments:
        if found is None:
            found = totals.lookup(increments.select(*totals.key))
        combined = combined.unionByName(found.withColumn("_moved", F.lit(False)))
    sums = combined.groupBy(*totals.key).agg(
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ),
        F.bool_or("_moved").alias("_moved"),
    )
    return totals.put(
        sums.filter("_moved").drop("_moved").withColumn(DELETED, F.col(count) == 0)
    )
