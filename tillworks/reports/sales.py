"""Sales records and per-SKU aggregates shared by the product and supply reports.

A *sale* is an item with a matching order. Items have no price, so a sale's ``amount`` is the full
order total. Unparseable amounts are always null, and a null SKU is treated as a separate product.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import sku_category
from tillworks.functions.money import zero_if_null, parse_money
from tillworks.functions.times import utc_month
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null
from tillworks.operators.skew import SkewSplit
from tillworks.operators.tasks import spread
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize, materialize_with_metric

# Number of extra candidate SKUs beyond the top N, in case some of their items match no order.
CANDIDATE_MULTIPLIER = 3

REACH_COLUMNS = ("unique_customers", "stores_sold_in")


def with_order_amount(orders: DataFrame) -> DataFrame:
    """Parse ``order_total`` into a decimal ``amount`` column."""
    return orders.withColumn("amount", parse_money("order_total"))


def join_sales(
    items: DataFrame, orders: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join items to their order's customer, store, time and amount, retaining ``keep`` columns.

    Amounts are parsed once per order, before the join. Both sides can be large, so there is no
    broadcast hint, and adaptive query execution handles skew from very large orders.
    """
    joined = items.withColumnRenamed("id", "item_id").join(
        with_order_amount(orders).withColumnRenamed("id", "order_id"), "order_id"
    )
    return joined.select(
        "item_id",
        "order_id",
        "sku",
        "customer_id",
        "store_id",
        "ordered_at",
        "amount",
        *keep
    )


def get_sales(shop: Shop) -> DataFrame:
    """Return the shop's ``join_sales`` rows, with ``has_total`` flagging a non-null raw total."""
    if shop.saved_sales is not None:
        return shop.saved_sales
    orders = shop.orders.withColumn("has_total", F.col("order_total").isNotNull())
    return join_sales(shop.items, orders, keep=["has_total"])


def with_materialized_sales(shop: Shop) -> Shop:
    """Return a copy of the shop with the item-order join materialized for reuse across reports.

    This join shuffles the two largest tables and dominates the cost of most reports.
    """
    return replace(shop, saved_sales=materialize(get_sales(shop)))


def sales_table(shop: Shop) -> DataFrame:
    """Build the sales fact table, with category and month, for downstream queries."""
    return get_sales(shop).select(
        "item_id",
        "order_id",
        "sku",
        sku_category("sku").alias("category"),
        "customer_id",
        "store_id",
        "ordered_at",
        utc_month("ordered_at").alias("order_month"),
        F.col("amount").alias("order_amount"),
    )


def order_lines(shop: Shop) -> DataFrame:
    """Count ``units`` per matched order and SKU, with the order's store, timestamp and amount.

    ``order_units`` is the order's total item count. ``all_named`` is true if every item in the
    order has a non-null SKU.
    """
    items = shop.items.filter(all_not_null("order_id")).select("order_id", "sku")
    split = SkewSplit.of(items, ["order_id"])
    lines = split.tally(
        items, order_units=F.sum("count"), all_named=F.every(all_not_null("sku"))
    )
    orders = with_order_amount(shop.orders).withColumnRenamed("id", "order_id")
    order_details = orders.select("order_id", "store_id", "ordered_at", "amount")
    return lines.withColumnRenamed("count", "units").join(order_details, "order_id")


def sku_sales(shop: Shop) -> DataFrame:
    """Aggregate units, exact distinct customer and store counts, and revenue per sold SKU.

    The full order total is attributed to each item, so revenue exceeds actual store revenue; use
    ``products.allocated_margins`` for figures that reconcile. Spark prunes unused columns and
    partitions the distinct counts by SKU and customer, so a hot SKU is not a bottleneck.
    """
    by_sku = get_sales(shop).groupBy("sku")
    return by_sku.agg(
        F.count("*").alias("total_sales"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("store_id").alias("stores_sold_in"),
        F.sum("amount").alias("total_revenue"),
        F.count_if(F.col("has_total") & F.col("amount").isNull()).alias(
            "unreadable_totals"
        ),
    )


def top_sku_sales(
    shop: Shop,
    count: int,
    eligible_skus: DataFrame | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the given ``columns`` of ``sku_sales`` for at least the top ``count`` SKUs.

    If ``eligible_skus`` is given, the top SKUs are chosen from that table.

    A SKU's item count is an upper bound on its sales and needs no join, so only items of the most
    frequent SKUs are joined to orders. If ties or unmatched items make the top ``count`` ambiguous,
    a second pass includes every SKU whose upper bound reaches the sales of the SKU at that rank.
    """

    def aggregate_sales(items: DataFrame) -> DataFrame:
        return sku_sales(shop.with_tables(items=items)).select(*columns)

    sku = F.col("sku")
    num_candidates = count + CANDIDATE_MULTIPLIER
    upper_bounds = shop.items.groupBy(sku).agg(F.count("*").alias("bound"))
    if eligible_skus is not None:
        upper_bounds = upper_bounds.join(
            eligible_skus.select(sku).distinct(), "sku", "left_semi"
        )
    top_rows = upper_bounds.orderBy(F.desc("bound")).take(num_candidates + 1)
    if (
        len(top_rows) <= num_candidates
        or top_rows[count - 1].bound == top_rows[num_candidates].bound
    ):
        return aggregate_sales(shop.items)

    candidates = [row.sku for row in top_rows[:num_candidates]]
    candidate_items = shop.items.filter(
        sku.isin(candidates) | (sku.isNull() & (None in candidates))
    )
    sorted_sales = F.sort_array(F.collect_list("total_sales"), asc=False)
    totals, cutoff = materialize_with_metric(
        aggregate_sales(candidate_items), zero_if_null(F.get(sorted_sales, count - 1))
    )
    if cutoff > top_rows[num_candidates].bound:
        return totals
    expanded_candidates = materialize(upper_bounds.filter(F.col("bound") >= cutoff))
    return aggregate_sales(
        join_lookup(
            shop.items, expanded_candidates, ["sku"], "left_semi", nulls_match=True
        )
    )


def sales_cube(shop: Shop) -> DataFrame:
    """Count units and distinct orders and customers by store, category and month, with subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for store, 2 for category, 1 for month.

    A plain cube with two distinct counts would expand every sale into 24 rows. An order has one
    store, month and customer, so sales are pre-aggregated by order to make order counts additive.
    Rows are exploded for subtotals only after a customer's rows are colocated in one task, at which
    point even the largest customer has no more rows than the cube.
    """
    category_rollup = F.col("whole")
    level = F.col("level")

    def aggregate_by_order(items: DataFrame) -> DataFrame:
        # Unlike grouping sets, explode preserves the existing partitioning.
        exploded = items.withColumn("whole", F.explode(F.lit([0, 1])))
        category = F.when(category_rollup == 0, F.col("category")).alias("category")
        return exploded.groupBy("order_id", category_rollup, category).agg(
            F.count("*").alias("units")
        )

    valid_items = shop.items.filter(all_not_null("order_id"))
    items = valid_items.select("order_id", sku_category("sku").alias("category"))
    split = SkewSplit.of(items, ["order_id"])
    order_units = split.apply(
        items, lambda df: aggregate_by_order(split.gathered(df)), aggregate_by_order
    )
    orders = shop.orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "store_id",
        utc_month("ordered_at").alias("order_month"),
    )
    base_totals = (
        order_units.join(orders, "order_id")
        .groupBy("customer_id", "whole", "store_id", "category", "order_month")
        .agg(F.sum("units").alias("units"), F.count("*").alias("order_count"))
    )

    rollup_levels = [0, 1, 4, 5]
    partition_keys = ["customer_id", "category"]
    expanded_totals = (
        spread(base_totals, partition_keys, len(rollup_levels) * split.row_count)
        .withColumn("level", F.explode(F.lit(rollup_levels)))
        .withColumn("rolled_up", level + 2 * category_rollup)
        .withColumn("store_id", F.when(level < 4, F.col("store_id")))
        .withColumn("order_month", F.when(level % 2 == 0, F.col("order_month")))
    )
    group_keys = ["rolled_up", "store_id", "category", "order_month"]
    sums = [F.sum(name).alias(name) for name in ("units", "order_count")]
    by_customer = expanded_totals.groupBy(*group_keys, "customer_id").agg(*sums)
    return by_customer.groupBy(*group_keys).agg(
        *sums, F.count("customer_id").alias("customers")
    )
