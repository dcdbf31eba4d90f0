"""Product sales and profitability reports. ``totals`` is the result of ``sales.sku_sales``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import name_or_sku, name_or_unknown, sku_category
from tillworks.functions.money import (
    TOTAL_TYPE,
    from_cents,
    zero_if_null,
    percent,
    safe_divide,
    to_cents,
)
from tillworks.functions.times import utc_month
from tillworks.operators.joins import join_lookup, left_join_many
from tillworks.operators.keys import all_not_null
from tillworks.operators.ordered import GroupSum, RowNumber, RunningSum, in_order
from tillworks.operators.ranking import ranking_order, rank_all, top_n, top_n_per_group
from tillworks.reports.sales import join_sales, get_sales
from tillworks.reports.supplies import with_supply_cost, unit_costs
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize

TOP_PRODUCTS = 20
TOP_SKUS = 10
TOP_PER_STORE = 5

# Cumulative percentage thresholds. A product gets the first class whose threshold exceeds the
# share of all units sold by higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

PRODUCT_COLUMNS = (
    "product",
    "sku",
    "total_sales",
    "unique_customers",
    "stores_sold_in",
    "total_revenue",
    "avg_revenue_per_sale",
    "supply_cost",
    "gross_profit",
    "gross_margin_pct",
)
_COST_COLUMNS = ("supply_cost", "gross_profit", "gross_margin_pct")


def join_supplies(totals: DataFrame, supplies: DataFrame) -> DataFrame:
    """Left join SKU totals to supplies, returning one row per sold SKU and supply.

    A SKU without supplies gets a single row with a null ``supply_id``.
    """
    return left_join_many(materialize(totals), with_supply_cost(supplies), ["sku"])


def with_margins(products: DataFrame) -> DataFrame:
    """Add product name, average revenue, profit and margin to the output of ``join_supplies``.

    Each row uses the name and cost of its own supply only, not the SKU's total supply cost.
    """
    revenue = F.col("total_revenue")
    units = F.col("total_sales")
    profit = (revenue - units * zero_if_null("supply_cost")).cast(TOTAL_TYPE)
    return products.withColumns(
        {
            "product": F.coalesce("supply_name", "sku"),
            "avg_revenue_per_sale": safe_divide(revenue, units),
            "gross_profit": profit,
            "gross_margin_pct": percent(profit, revenue),
        }
    )


def top_products(
    totals: DataFrame, supplies: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by units sold, with one row and rank per SKU and supply."""
    # Every SKU yields at least one row, so the limit can be pushed down to both sides of the join.
    top_skus = totals.orderBy(*ranking_order("total_sales", ["sku"])).limit(limit)
    limited_supplies = top_n_per_group(
        with_supply_cost(supplies), limit, ["sku"], ["supply_id"]
    )
    products = top_skus.join(limited_supplies.drop("rank"), "sku", "left")
    ranked = top_n(products, limit, "total_sales", ["sku", "supply_id"])
    return with_margins(ranked).select("rank", *PRODUCT_COLUMNS)


def best_seller(ranked_products: DataFrame) -> DataFrame:
    """Return the top-ranked row of ``top_products``.

    Cost, profit and margin are null if the supply cost is null or zero.
    """
    cost_cols = {
        name: F.when(F.col("supply_cost") != 0, F.col(name)) for name in _COST_COLUMNS
    }
    top_product = ranked_products.filter(F.col("rank") == 1).drop("rank")
    return top_product.withColumns(
        {"product": name_or_sku("product", "sku"), **cost_cols}
    )


def product_profitability(totals: DataFrame, supplies: DataFrame) -> DataFrame:
    """Compute profitability for all sold products, with defaults for missing names and metrics."""
    return with_margins(join_supplies(totals, supplies)).select(
        "sku",
        "supply_id",
        name_or_unknown("product").alias("product"),
        "total_sales",
        "unique_customers",
        *(zero_if_null(name).alias(name) for name in ("total_revenue", *_COST_COLUMNS)),
    )


def category_totals(totals: DataFrame) -> DataFrame:
    """Aggregate product count, units sold and revenue by category."""
    return totals.groupBy(sku_category("sku").alias("category")).agg(
        F.count("sku").alias("unique_products"),
        F.sum("total_sales").alias("total_category_sales"),
        F.sum("total_revenue").cast(TOTAL_TYPE).alias("total_category_revenue"),
    )


def category_sales(totals: DataFrame) -> DataFrame:
    """Rank ``category_totals`` by units sold, descending."""
    categories = category_totals(totals)
    ranked = rank_all(categories, "total_category_sales", "category")
    return ranked.select(F.col("rank").cast("int"), *categories.columns)


def items_per_sku(items: DataFrame) -> DataFrame:
    """Return the item ``count`` per SKU, including items with no matching order."""
    return items.groupBy("sku").count()


def sku_counts(items: DataFrame, limit: int = TOP_SKUS) -> DataFrame:
    """Rank the top SKUs by item count. Does not require orders or valid amounts."""
    return top_n(items_per_sku(items), limit, "count", ["sku"])


def abc_classes(totals: DataFrame) -> DataFrame:
    """Rank SKUs by units sold and classify them as core (A), mid-tier (B) or long tail (C)."""
    sku_units = totals.filter(all_not_null("sku")).select(
        "sku", F.col("total_sales").alias("units")
    )
    ranked = rank_all(
        sku_units,
        "units",
        "sku",
        cumulative_units=RunningSum("units"),
        all_units=GroupSum("units"),
    )
    preceding_units = F.col("cumulative_units") - F.col("units")
    class_exprs = (
        F.when(preceding_units * 100 < F.col("all_units") * threshold_pct, label)
        for label, threshold_pct in ABC_LIMITS.items()
    )
    return ranked.withColumn("abc_class", F.coalesce(*class_exprs, F.lit("C"))).drop(
        "all_units"
    )


def allocated_margins(shop: Shop) -> DataFrame:
    """Compute product margins from allocated revenue that reconciles with store revenue.

    Each order total is allocated evenly across its items in cents, with the remainder going to the
    lowest item ids. Unit cost is the sum of all supply costs for the SKU.
    """
    valid_items = shop.items.filter(all_not_null("order_id"))
    numbered = in_order(
        valid_items, ["order_id"], ["id"], nth=RowNumber(), size=GroupSum(F.lit(1))
    )
    priced_sales = join_sales(numbered, shop.orders, keep=["nth", "size"]).filter(
        all_not_null("amount")
    )

    cents = to_cents(F.abs("amount"))
    order_size = F.col("size")
    item_cents = F.call_function("div", cents, order_size) + (
        F.col("nth") <= cents % order_size
    ).cast("int")
    sku_revenue = priced_sales.groupBy("sku").agg(
        F.count("*").alias("units"),
        from_cents(
            F.sum(F.when(F.col("amount") < 0, -item_cents).otherwise(item_cents))
        ).alias("revenue"),
    )
    unit_cost = zero_if_null("unit_cost")
    profit = (F.col("revenue") - F.col("units") * unit_cost).cast(TOTAL_TYPE)
    return sku_revenue.join(unit_costs(shop.supplies), "sku", "left").withColumns(
        {
            "unit_cost": unit_cost,
            "profit": profit,
            "margin_pct": percent(profit, F.col("revenue")),
        }
    )


def top_products_by_store(shop: Shop, limit: int = TOP_PER_STORE) -> DataFrame:
    """Return the top SKUs per store and month, with their rank in the previous month.

    The previous rank may exceed ``limit``. To avoid a full sort of each month, it is computed as
    one plus the number of higher-ranked SKUs.
    """
    group_keys = ["store_id", "order_month"]
    valid_sales = get_sales(shop).filter(all_not_null("sku", "store_id", "ordered_at"))
    counts = materialize(
        valid_sales.groupBy(
            "store_id", utc_month("ordered_at").alias("order_month"), "sku"
        ).agg(F.count("*").alias("units"))
    )
    previous_month = counts.select(
        "store_id",
        F.add_months("order_month", 1).alias("order_month"),
        "sku",
        F.struct((-F.col("units")).alias("shortfall"), "sku").alias("standing"),
    )
    top_skus = materialize(
        top_n_per_group(counts, limit, group_keys, ranking_order("units", ["sku"]))
    )
    top_sku_history = previous_month.join(top_skus, [*group_keys, "sku"], "left_semi")
    previous_sort_keys = previous_month.select(
        *group_keys, F.col("standing").alias("rival")
    )
    previous_ranks = (
        join_lookup(previous_sort_keys, top_sku_history, group_keys)
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*group_keys, "sku")
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    ranked = top_skus.join(previous_ranks, [*group_keys, "sku"], "left")
    return ranked.select(*group_keys, "rank", "sku", "units", "previous_rank")
