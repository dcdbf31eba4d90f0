"""The reports as queries. Each takes a session and the folder that holds the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.reports import (
    baskets,
    customers,
    estimates,
    products,
    sales,
    stores,
    supplies,
)
from tillworks.sources.inputs import Shop

USAGE_YEAR_START = date(2024, 1, 1)
USAGE_WEEKS = 52
REACH_DAYS = 28


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold, with customer reach, revenue, profit and margin."""
    shop = Shop.from_folder(spark, data_dir)
    totals = sales.top_sku_sales(shop, products.TOP_PRODUCTS)
    return products.top_products(totals, shop.supplies)


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product, with profit metrics if its cost is known."""
    shop = Shop.from_folder(spark, data_dir)
    totals = sales.top_sku_sales(shop, count=1)
    return products.best_seller(products.top_products(totals, shop.supplies, limit=1))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product count, units and revenue per category, ranked by units sold."""
    return products.category_sales(sales.sku_sales(Shop.from_folder(spark, data_dir)))


def sku_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent SKUs, using only the items table."""
    return products.sku_counts(Shop.from_folder(spark, data_dir).items)


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profitability for all sold products, with missing values filled for display."""
    shop = Shop.from_folder(spark, data_dir)
    return products.product_profitability(sales.sku_sales(shop), shop.supplies)


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by units sold and classify them as core (A), mid-tier (B) or long tail (C)."""
    return products.abc_classes(sales.sku_sales(Shop.from_folder(spark, data_dir)))


def allocated_sku_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product margins that reconcile with store revenue."""
    return products.allocated_margins(Shop.from_folder(spark, data_dir))


def top_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five SKUs per store and month, with their rank in the previous month."""
    return products.top_products_by_store(Shop.from_folder(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units, orders and customers by store, category and month, with all subtotals."""
    return sales.sales_cube(Shop.from_folder(spark, data_dir))


def supply_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most used supplies with unit cost, customer reach and total cost."""
    shop = Shop.from_folder(spark, data_dir)
    required_cols = ["sku", "total_sales", "unique_customers"]
    totals = sales.top_sku_sales(
        shop, supplies.TOP_SUPPLIES, shop.supplies, required_cols
    )
    return supplies.supply_performance(totals, shop.supplies)


def perishable_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare perishable and non-perishable supplies by count, usage and cost."""
    shop = Shop.from_folder(spark, data_dir)
    return supplies.perishable_comparison(sales.sku_sales(shop), shop.supplies)


def supply_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all units sold that use each supply."""
    shop = Shop.from_folder(spark, data_dir)
    return supplies.supply_utilization(sales.sku_sales(shop), shop.supplies)


def supply_weekly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and peak of each supply's weekly usage in 2024."""
    return supplies.weekly_usage(
        Shop.from_folder(spark, data_dir), USAGE_YEAR_START, USAGE_WEEKS
    )


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and revenue per store, including stores with no orders."""
    return stores.store_performance(Shop.from_folder(spark, data_dir))


def store_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, tax, supply cost and profit per store and month."""
    return stores.monthly_profit(Shop.from_folder(spark, data_dir))


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily store revenue, 7-day rolling sum, running total and week-over-week change."""
    return stores.daily_trend(Shop.from_folder(spark, data_dir).orders)


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly year-over-year revenue growth for stores open in both periods."""
    return stores.same_store_growth(Shop.from_folder(spark, data_dir))


def store_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's orders by weekday and hour, ranked by volume."""
    return stores.peak_hours(Shop.from_folder(spark, data_dir))


def customer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, first and last order, and mean order interval."""
    return customers.customer_patterns(Shop.from_folder(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by spend and order count relative to the mean of active customers."""
    return customers.customer_segments(Shop.from_folder(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(Shop.from_folder(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first-order month."""
    return customers.cohort_retention(Shop.from_folder(spark, data_dir))


def sku_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repeat buyer count and median repurchase interval per SKU."""
    return customers.sku_repurchase(Shop.from_folder(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together at least three times, with confidence and lift."""
    return baskets.basket_pairs(Shop.from_folder(spark, data_dir).items)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of products bought in the same order."""
    return baskets.frequent_baskets(Shop.from_folder(spark, data_dir).items)


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-purchased products into connected components."""
    return baskets.product_groups(Shop.from_folder(spark, data_dir).items)


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return baskets.product_centrality(Shop.from_folder(spark, data_dir).items)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose customer sets have high Jaccard similarity."""
    return baskets.similar_products(Shop.from_folder(spark, data_dir))


def approx_sku_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and store counts per SKU."""
    return estimates.estimate_sku_reach(Shop.from_folder(spark, data_dir))


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, per store and overall."""
    return estimates.estimate_order_quantiles(Shop.from_folder(spark, data_dir).orders)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which SKUs account for at least 0.5% of all items."""
    return estimates.estimate_best_sellers(Shop.from_folder(spark, data_dir).items)


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of stores."""
    return estimates.estimate_store_overlap(Shop.from_folder(spark, data_dir))
