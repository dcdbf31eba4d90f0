"""The checks as queries. Each takes a session and the folder that holds the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.quality import loads, orders, tables
from tillworks.sources.inputs import Shop, read_input

PREVIEW_ROWS = 10


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return loads.count_table_rows(Shop.from_folder(spark, data_dir))


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-table row counts, their total and the latest load's throughput."""
    shop = Shop.from_folder(spark, data_dir)
    return loads.compute_load_stats(shop, read_input(spark, data_dir, "api_loads"))


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, record count, duration and records per second of each load."""
    return loads.load_throughput(
        read_input(spark, data_dir, "api_loads"),
        read_input(spark, data_dir, "api_pages"),
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source records that were not loaded because of page limits or early stops."""
    return loads.find_unloaded_records(
        Shop.from_folder(spark, data_dir),
        read_input(spark, data_dir, "api_loads"),
        read_input(spark, data_dir, "api_pages"),
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with the lowest ids as a deterministic preview."""
    return Shop.from_folder(spark, data_dir).orders.orderBy("id").limit(PREVIEW_ROWS)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations between the stored tables."""
    return tables.find_broken_references(Shop.from_folder(spark, data_dir))


def sku_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU spelling variants, with the canonical SKU and affected item and supply counts."""
    return tables.find_sku_variants(Shop.from_folder(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank, distinct and most-frequent-value counts for every stored column."""
    return tables.profile_tables(Shop.from_folder(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were resubmitted within a minute under a different id."""
    return orders.find_duplicate_orders(Shop.from_folder(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier order totals using each store's interquartile range."""
    return orders.find_value_outliers(Shop.from_folder(spark, data_dir).orders)


def implausible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that predate their store or have a placeholder time or non-positive total."""
    return orders.find_implausible_orders(Shop.from_folder(spark, data_dir))
