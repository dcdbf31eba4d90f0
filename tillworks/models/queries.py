"""The models at fixed cut-offs. Each takes a session and the folder that holds the input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import customers, demand, prices, recommendations, restocking
from tillworks.sources.inputs import Shop, read_input

# The data runs through 2024. The last quarter or last four weeks are held out for evaluation.
HISTORY_END = date(2025, 1, 1)
HELD_OUT_QUARTER = date(2024, 10, 1)
HELD_OUT_WEEKS = date(2024, 12, 4)
PLANNED_WEEK = date(2024, 12, 30)
STOCKTAKE = date(2024, 12, 4)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count, order value and recency."""
    return customers.cluster_customers(
        Shop.from_folder(spark, data_dir).orders, HISTORY_END
    )


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days."""
    orders = Shop.from_folder(spark, data_dir).orders
    return customers.predict_repeat_purchases(orders, HELD_OUT_QUARTER)


def sku_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's unit price from order totals."""
    return prices.learn_prices(Shop.from_folder(spark, data_dir), HELD_OUT_QUARTER)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily unit sales per product for the next four weeks."""
    return demand.forecast_demand(Shop.from_folder(spark, data_dir), HELD_OUT_WEEKS)


def supply_restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each store's supply orders for the coming week, balancing spoilage against stockouts."""
    return restocking.build_restock_plan(
        Shop.from_folder(spark, data_dir), PLANNED_WEEK
    )


def stock_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each store's remaining order quantities and expected spoilage after the stocktake."""
    plan = restocking.build_restock_plan(Shop.from_folder(spark, data_dir), STOCKTAKE)
    stock_counts, shelf_lives = (
        read_input(spark, data_dir, name) for name in ("stock_counts", "shelf_lives")
    )
    return restocking.project_stock(plan, stock_counts, shelf_lives)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer that they have not bought yet."""
    return recommendations.recommend(
        Shop.from_folder(spark, data_dir), HELD_OUT_QUARTER
    )
