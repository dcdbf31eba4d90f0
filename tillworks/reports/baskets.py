"""Market basket analysis: products that are bought together.

A *basket* is the set of distinct SKUs sharing an order id, whether or not that order is stored.
Baskets are never truncated; ``operators.overlap`` handles large ones efficiently.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.graph import find_connected_components, page_rank
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.joins import join_lookup
from tillworks.operators.overlap import (
    Memberships,
    build_small_group_edges,
    find_overlapping_pairs,
    partner_counts,
)
from tillworks.reports.sales import get_sales
from tillworks.session import run_concurrently
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize, scratch_job


def basket_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_baskets`` baskets, with lift and two-way confidence."""
    baskets = _basket_memberships(items)
    shared_count = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    lift = (
        shared_count.cast("double")
        * baskets.group_count
        / (size_a.cast("double") * size_b)
    )
    return find_overlapping_pairs(baskets, min_shared=min_baskets).select(
        F.col("a").alias("sku_a"),
        F.col("b").alias("sku_b"),
        shared_count.alias("baskets"),
        (shared_count / size_a).alias("confidence_ab"),
        (shared_count / size_b).alias("confidence_ba"),
        lift.alias("lift"),
    )


def frequent_baskets(
    items: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find frequent itemsets of any size that meet both ``min_baskets`` and ``min_support``."""
    baskets = _basket_memberships(items)
    return find_frequent_itemsets(baskets, min_baskets, min_support).select(
        F.col("members").alias("skus"),
        F.size("members").alias("set_size"),
        F.col("groups").alias("baskets"),
        F.try_divide("groups", F.lit(baskets.group_count)).alias("support"),
    )


def product_groups(
    items: DataFrame, min_baskets: int = 3, min_similarity: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return each product's group, identified by its smallest SKU, and the group size.

    Groups are connected components. Two products have an edge if they share at least
    ``min_baskets`` baskets and their Jaccard similarity is at least ``min_similarity``.
    """
    baskets = _basket_memberships(items)
    edges = find_overlapping_pairs(baskets, min_baskets, min_similarity)
    components = find_connected_components(edges.select("a", "b")).toDF("sku", "root")
    sku_groups = (
        baskets.sizes.select(F.col("member").alias("sku"))
        .join(components, "sku", "left")
        .select("sku", F.coalesce("root", "sku").alias("group_sku"))
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_sku")).count()
    return join_lookup(sku_groups, non_root_counts, ["group_sku"], "left").select(
        "sku", "group_sku", (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    )


def product_centrality(
    items: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's degree (partner count) and PageRank in the co-purchase graph."""
    with scratch_job(items.sparkSession) as finalize:
        baskets = _basket_memberships(items)
        edges = materialize(build_small_group_edges(baskets))
        degrees, scores = run_concurrently(
            items.sparkSession,
            [
                partial(partner_counts, baskets, edges),
                partial(page_rank, baskets, edges, damping, tolerance),
            ],
        )
        return finalize(
            degrees.join(scores, "member").withColumnRenamed("member", "sku")
        )


def similar_products(
    shop: Shop, min_similarity: Fraction = Fraction(2, 5), min_buyers: int = 5
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``.

    Candidates are pruned by size filtering and prefix filtering, where each prefix omits the buyers
    with the most distinct products. Unlike hash-based approximation, this has no false negatives.
    """
    purchases = materialize(get_sales(shop).select("customer_id", "sku").distinct())
    buyers = Memberships.of(purchases, group="customer_id", member="sku")
    shared_count = F.col("shared")
    return find_overlapping_pairs(
        buyers, min_similarity=min_similarity, min_size=min_buyers
    ).select(
        F.col("a").alias("sku_a"),
        F.col("b").alias("sku_b"),
        shared_count.alias("shared_buyers"),
        (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
            "similarity"
        ),
    )


def _basket_memberships(items: DataFrame) -> Memberships:
    return Memberships.of(items, group="order_id", member="sku")
