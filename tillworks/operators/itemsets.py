"""Frequent itemset mining: find sets of members that co-occur in many groups."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import union_all
from tillworks.operators.overlap import Memberships
from tillworks.operators.tasks import spread
from tillworks.storage.scratch import IterationCheckpoints, materialize_with_metric


def find_frequent_itemsets(
    memberships: Memberships, min_groups: int, min_support: Fraction
) -> DataFrame:
    """Return every frequent itemset (``members``) of any size with its support count (``groups``).

    An itemset is frequent if it occurs in at least ``min_groups`` groups and at least a
    ``min_support`` fraction of all groups. Each iteration extends only occurrences of frequent
    itemsets, by one member. Groups are first pruned to their frequent members, of which there are
    at most the mean group size divided by ``min_support``, and identical groups are merged into one
    weighted row. Unlike an FP-tree, none of this has to fit in memory.
    """
    min_count = max(min_groups, ceil(min_support * memberships.group_count))
    frequent_items = memberships.sizes.filter(F.col("size") >= min_count)
    itemsets = [
        frequent_items.select(
            F.array("member").alias("members"), F.col("size").alias("groups")
        )
    ]

    frequent_memberships = join_lookup(
        memberships.rows, frequent_items, ["member"], "left_semi"
    )
    transactions = (
        spread(frequent_memberships, ["group"], memberships.row_count)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("member")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("groups"))
    )
    prefixes = _extend_itemsets(
        transactions.withColumn("members", F.slice("rest", 1, 0))
    )
    checkpoints = IterationCheckpoints()
    while True:
        occurrences = _extend_itemsets(
            checkpoints.write(prefixes.filter(F.size("rest") > 0))
        )
        support_counts = occurrences.groupBy("members").agg(
            F.sum("groups").alias("groups")
        )
        frequent = support_counts.filter(F.col("groups") >= min_count)
        frequent, frequent_count = materialize_with_metric(frequent, F.count("*"))
        if not frequent_count:
            checkpoints.release()
            return union_all(itemsets)
        itemsets.append(frequent)
        prefixes = occurrences.join(frequent, "members", "left_semi")


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each occurrence by each item in ``rest``, keeping later items as the new ``rest``."""
    exploded = occurrences.select("*", F.posexplode("rest").alias("at", "member"))
    return exploded.select(
        F.array_append("members", F.col("member")).alias("members"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "groups",
    )
