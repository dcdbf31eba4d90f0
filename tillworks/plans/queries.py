"""Batch jobs that run end to end on a temporary dataset.

Each job takes a SparkSession and the directory containing the input tables. Jobs that write a
table read it back and return the result.
"""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import utc_midnight
from tillworks.operators.evolution import IS_OBJECT_COLUMN
from tillworks.operators.keys import all_not_null, union_all
from tillworks.plans import feeds, history, sku_totals, supply_costs
from tillworks.plans.ingest import (
    RECORDS_PER_FILE,
    import_tables,
    ingest,
    summarize_load_outcomes,
    get_outstanding_pages,
    union_shop_tables,
)
from tillworks.quality.tables import describe_columns
from tillworks.reports import stores
from tillworks.reports.analysis import SalesAnalysis
from tillworks.reports.sales import get_sales, sales_table
from tillworks.sources.endpoints import (
    ITEMS,
    ORDERS,
    ORIGIN,
    SHOP_ENDPOINTS,
    SHOP_TABLES,
    SUPPLIES,
    Discovery,
    Endpoint,
)
from tillworks.sources.inputs import Shop, read_input
from tillworks.storage.table import Table

logger = logging.getLogger(__name__)

REFUNDS = Endpoint("refunds", primary_key=("refund_no",))

# Schema expected by consumers of the refunds table. It is not declared at ingestion.
REFUND_SCHEMA = (
    "refund_no bigint, load_id bigint, order_id string, refunded_at timestamp, "
    "amount string, approved boolean"
)

BOOKS_CLOSED_BEFORE = date(2025, 1, 1)
AUDIT_DAY = date(2025, 1, 16)

# Pre-aggregate before each join to avoid skew from high-volume orders, customers or stores.
PERISHABLE_UNITS_BY_STORE = """
    WITH by_order AS (
        SELECT order_id, count(*) AS units FROM items
        WHERE sku IN (SELECT sku FROM supplies WHERE perishable) GROUP BY order_id),
    by_customer AS (
        SELECT store_id, customer_id, sum(units) AS units
        FROM by_order JOIN orders ON order_id = orders.id GROUP BY store_id, customer_id),
    by_store AS (
        SELECT store_id, sum(units) AS units, count(*) AS customers
        FROM by_customer JOIN customers ON customer_id = customers.id GROUP BY store_id)
    SELECT store_id, name AS store_name, units, customers
    FROM by_store JOIN stores ON store_id = stores.id
"""


def pages_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sequenced feed of the order records on all pages, as input for the history jobs."""
    return feeds.build_feed_from_pages(read_input(spark, data_dir, "api_pages"), ORDERS)


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated, unchanged and discarded records for each run of the order feed."""
    return feeds.summarize_changes(*_read_orders_and_feed(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's closed months that are restated by late-arriving or corrected orders."""
    return history.revenue_restatements(
        *_read_orders_and_feed(spark, data_dir), BOOKS_CLOSED_BEFORE
    )


def _read_pages_and_loads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "api_pages"), read_input(
        spark, data_dir, "api_loads"
    )


def _read_orders_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "shop_orders"), read_input(
        spark, data_dir, "order_feed"
    )
