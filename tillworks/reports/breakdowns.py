"""Intermediate steps of the product and supply reports, computed over the full catalog.

Use these to trace how a metric is derived, or to look it up for a product outside a report's
top N. Each takes a SparkSession and the input data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.labels import (
    name_or_sku,
    name_or_unknown,
    sku_category,
    format_yes_no,
)
from tillworks.functions.money import zero_if_null
from tillworks.operators.ranking import ranking_order, rank_all, top_n
from tillworks.reports import products, sales, supplies
from tillworks.sources.inputs import Shop


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its raw total and the parsed decimal amount."""
    return sales.with_order_amount(Shop.from_folder(spark, data_dir).orders)


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item with its SKU category."""
    return Shop.from_folder(spark, data_dir).items.withColumn(
        "category", sku_category("sku")
    )


def items_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items per SKU, including items with no matching order."""
    return products.items_per_sku(Shop.from_folder(spark, data_dir).items)


def sku_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all SKUs by item count."""
    return rank_all(items_per_sku(spark, data_dir), "count", "sku").select(
        "rank", "sku", "count"
    )


def sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct customer and store counts for each sold SKU."""
    totals = sales.sku_sales(Shop.from_folder(spark, data_dir))
    return totals.select("sku", "unique_customers", "stores_sold_in")


def sku_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold SKU's sales count and the sum of the associated order totals."""
    totals = sales.sku_sales(Shop.from_folder(spark, data_dir))
    return totals.select("sku", "total_sales", "total_revenue")


def skus_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold SKUs sorted by sales count, descending."""
    return sku_revenue(spark, data_dir).orderBy(*ranking_order("total_sales", ["sku"]))


def top_earning_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 SKUs ranked by revenue."""
    return top_n(
        sku_revenue(spark, data_dir), products.TOP_PRODUCTS, "total_revenue", ["sku"]
    )


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SKU totals by category."""
    return products.category_totals(sku_revenue(spark, data_dir))


def sold_skus_with_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sold SKUs to their supplies."""
    supplies_df = Shop.from_folder(spark, data_dir).supplies
    return products.join_supplies(sku_revenue(spark, data_dir), supplies_df)


def product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product row's name and cost, defaulting to the SKU and zero when missing."""
    return products.with_margins(sold_skus_with_supplies(spark, data_dir)).select(
        "sku", "supply_id", "product", zero_if_null("supply_cost").alias("supply_cost")
    )


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product row's revenue per sale, profit and margin, or null where undefined."""
    return products.with_margins(sold_skus_with_supplies(spark, data_dir)).select(
        "sku", "supply_id", "avg_revenue_per_sale", "gross_profit", "gross_margin_pct"
    )


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top products report's metrics for every product row, without ranking."""
    shop = Shop.from_folder(spark, data_dir)
    metrics = products.with_margins(
        products.join_supplies(sales.sku_sales(shop), shop.supplies)
    )
    return metrics.select("supply_id", *products.PRODUCT_COLUMNS)


def supply_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units, reach and cost of every supply, including those with no sales."""
    shop = Shop.from_folder(spark, data_dir)
    return supplies.supply_usage(sales.sku_sales(shop), shop.supplies)


def supply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supply's display values for lists and headlines."""
    return supplies.with_supply_cost(Shop.from_folder(spark, data_dir).supplies).select(
        "supply_id",
        name_or_unknown("supply_name").alias("list_label"),
        name_or_sku("supply_name", "sku").alias("headline_label"),
        format_yes_no("perishable").alias("perishable_label"),
        zero_if_null("supply_cost").alias("supply_cost"),
    )
