"""Approximate aggregations using mergeable sketches, for metrics too expensive to compute exactly.

Each task sketches its own partition and only sketches are shuffled, so data skew has no effect.
With few groups and large sketches, the merge runs in two stages so that no single task receives
a sketch from every input file.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import AMOUNT_TYPE, from_cents, to_cents
from tillworks.functions.times import utc_date
from tillworks.operators.keys import all_not_null
from tillworks.reports.sales import with_order_amount, get_sales
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize

# Log2 of the sketch sizes. The standard errors are about 1.1% (HLL) and 0.8% (Theta).
HLL_SIZE = 13
THETA_SIZE = 14

# At this size the normalized rank error of a quantile is below 0.1%.
KLL_SIZE = 4_096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

MERGE_BUCKETS = 512


def estimate_sku_reach(shop: Shop) -> DataFrame:
    """Return each sold SKU's exact sales count and approximate distinct customers and stores."""
    by_sku = get_sales(shop).groupBy("sku")
    return by_sku.agg(
        F.count("*").alias("total_sales"),
        F.hll_sketch_estimate(_distinct_sketch("customer_id")).alias(
            "unique_customers"
        ),
        F.hll_sketch_estimate(_distinct_sketch("store_id")).alias("stores_sold_in"),
    )


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and an HLL sketch of customers (at most 8 KB) per store and day."""
    return (
        orders.filter(all_not_null("store_id", "customer_id", "ordered_at"))
        .groupBy("store_id", utc_date("ordered_at").alias("order_date"))
        .agg(
            F.count("*").alias("orders"),
            _distinct_sketch("customer_id").alias("customers"),
        )
    )


def estimate_rolling_reach(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Compute each store's rolling orders and estimated customers from ``build_daily_sketches``."""
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("order_date"))
    rolling_window = store_window.rangeBetween(1 - days, 0)
    customer_count = F.hll_sketch_estimate(
        F.hll_union_agg("customers").over(rolling_window)
    )
    return daily_sketches.select(
        "store_id",
        "order_date",
        F.sum("orders").over(rolling_window).alias(f"orders_{days}d"),
        customer_count.alias(f"customers_{days}d"),
    )


def estimate_order_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per store and overall."""
    sketch = F.kll_sketch_agg_bigint(to_cents(F.col("amount")), KLL_SIZE)
    merged_sketches = (
        with_order_amount(orders)
        .groupBy("store_id", _merge_bucket())
        .agg(F.count("amount").alias("orders"), sketch.alias("sketch"))
        .filter(F.col("orders") > 0)
        .rollup("store_id")
        .agg(
            F.when(F.grouping("store_id") == 1, "all")
            .otherwise("store")
            .alias("scope"),
            F.sum("orders").alias("order_count"),
            F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = (
        from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, q in QUANTILES.items()
    )
    return merged_sketches.select("scope", "store_id", "order_count", *quantiles)


def estimate_best_sellers(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find SKUs with at least ``min_share`` of all items, using memory independent of catalog size.

    No SKU below ``min_share - tolerance`` is returned, and the error in ``units`` is less than
    ``tolerance`` times the total item count, regardless of input order.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the item count.
    num_counters = F.lit(ceil(3.5 / (tolerance / 4)))
    sketch = F.call_function("approx_top_k_accumulate", F.col("sku"), num_counters)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), num_counters)
    top_k = F.call_function(
        "approx_top_k_estimate", merged, F.lit(ceil(1 / (min_share - tolerance)))
    )
    # Group by a constant so that empty partitions don't emit empty sketches, which can't be merged.
    return (
        items.filter(all_not_null("sku"))
        .groupBy(_merge_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("units"))
        .groupBy(F.lit("all"))
        .agg(top_k.alias("leaders"), F.sum("units").alias("total_units"))
        .select(F.inline("leaders").alias("sku", "units"), "total_units")
        .filter(F.col("units") >= F.col("total_units") * (min_share - tolerance / 2))
    )


def estimate_store_overlap(shop: Shop) -> DataFrame:
    """Estimate the union and intersection sizes of the customer sets for each pair of stores.

    The self-join uses only one sketch per store, and store count does not grow with order volume.
    """
    store_ids = shop.stores.select(F.col("id").alias("store_id"))
    sketches = materialize(
        shop.orders.filter(all_not_null("customer_id"))
        .groupBy("store_id", _merge_bucket())
        .agg(F.theta_sketch_agg(_hash_id("customer_id"), THETA_SIZE).alias("sketch"))
        .groupBy("store_id")
        .agg(F.theta_union_agg("sketch", THETA_SIZE).alias("sketch"))
        .join(store_ids, "store_id", "left_semi")
        .withColumn("number", F.row_number().over(Window.orderBy("store_id")))
    )
    sketches_a = sketches.toDF("store_a", "sketch_a", "number")
    sketches_b = sketches.toDF("store_b", "sketch_b", "number").filter(
        F.col("number") > 1
    )
    preceding_row_numbers = F.explode(F.sequence(F.lit(1), F.col("number") - 1))
    pairs = sketches_b.withColumn("number", preceding_row_numbers).join(
        sketches_a, "number"
    )

    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return pairs.select(
        "store_a",
        "store_b",
        union_size.alias("either_customers"),
        F.least(intersection_size, union_size).alias("shared_customers"),
    )


def _merge_bucket() -> Column:
    """Return the first-stage merge bucket for the current partition's sketches."""
    return F.spark_partition_id() % MERGE_BUCKETS


def _hash_id(column: str) -> Column:
    """Hash non-null ids. Sketches would otherwise skip the empty string, which is a valid id."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(_hash_id(column), HLL_SIZE)
