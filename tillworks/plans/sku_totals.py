"""Aggregate table of units and revenue per SKU, updated incrementally as orders and items change."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import total
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import latest_per_key, union_all
from tillworks.plans.feeds import get_keyed_records, state_table
from tillworks.reports.sales import with_order_amount
from tillworks.session import run_concurrently
from tillworks.storage.changes import (
    WEIGHT,
    add_to_totals,
    apply_changes,
    compute_pending_changes,
)
from tillworks.storage.dataset import Dataset
from tillworks.storage.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

TABLE = "sku_totals"

# Units per order and SKU, used to look up a changed order's items without a full scan.
LINES = "sku_totals_lines"


def build_sku_totals(dataset: Dataset) -> None:
    """Compute and write the SKU totals from the dataset's current orders and items."""
    lines = dataset.new_table(LINES, ["order_id", "sku"], lookup_by=["order_id"])
    lines = lines.overwrite(
        _aggregate_order_lines(_with_unit_weight(dataset.read("items")))
    )
    sales = _weighted_sales(lines.read(), _with_unit_weight(dataset.read("orders")))
    totals = dataset.new_table(TABLE, ["sku"], lookup_by=["sku"]).put(
        _weighted_totals(sales)
    )
    dataset.commit(lines, totals)


def update_sku_totals(
    dataset: Dataset, order_feed: DataFrame, item_feed: DataFrame
) -> None:
    """Merge both feeds and apply the resulting sales additions and retractions to the totals.

    Two delta joins replace the full join: changed orders with the pre-merge items, and changed
    items with the post-merge orders. Stored orders and lines are each read once, and only for
    orders affected by either feed. All tables are committed together.
    """
    spark = dataset.spark
    orders = state_table(dataset, "orders")
    items = state_table(dataset, "items")
    lines = dataset.table(LINES)
    incoming_orders = get_keyed_records(order_feed)
    with scratch_scope():
        item_changes = materialize(
            compute_pending_changes(items, get_keyed_records(item_feed))
        )
        line_changes = materialize(
            _aggregate_order_lines(item_changes).filter(F.col("units") != 0)
        )
        order_ids = line_changes.select("order_id").union(incoming_orders.select("id"))
        affected_ids, affected_count = materialize_with_metric(
            order_ids.distinct(), F.count("*")
        )
        existing_orders, existing_lines = run_concurrently(
            spark,
            [
                lambda: materialize(
                    orders.lookup(affected_ids.toDF("id"), affected_count)
                ),
                lambda: materialize(lines.lookup(affected_ids, affected_count)),
            ],
        )
        order_changes = materialize(
            compute_pending_changes(orders, incoming_orders, found=existing_orders)
        )
        updated_orders, updated_items, updated_lines = run_concurrently(
            spark,
            [
                partial(apply_changes, orders, order_changes),
                partial(apply_changes, items, item_changes),
                partial(
                    add_to_totals,
                    lines,
                    line_changes,
                    count="units",
                    found=existing_lines,
                ),
            ],
        )
        order_versions = union_all(
            [existing_orders, order_changes.filter(F.col(WEIGHT) > 0).drop(WEIGHT)]
        )
        current_orders = latest_per_key(order_versions, orders.key, orders.order)
        order_sales_deltas = _weighted_sales(existing_lines, order_changes)
        item_sales_deltas = _weighted_sales(
            line_changes, _with_unit_weight(current_orders)
        )
        sku_deltas = materialize(
            _weighted_totals(order_sales_deltas.unionByName(item_sales_deltas))
        )
        totals = add_to_totals(dataset.table(TABLE), sku_deltas, count="total_sales")
    dataset.commit(updated_orders, updated_items, updated_lines, totals)


def read_sku_totals(dataset: Dataset) -> DataFrame:
    """Return sales and revenue per sold SKU. Revenue is null if no sale has a parseable total."""
    revenue = F.when(F.col("priced_sales") > 0, F.col("revenue"))
    return dataset.read(TABLE).select(
        "sku", "total_sales", revenue.alias("total_revenue")
    )


def _with_unit_weight(df: DataFrame) -> DataFrame:
    return df.withColumn(WEIGHT, F.lit(1))


def _aggregate_order_lines(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id", "sku").agg(F.sum(WEIGHT).alias("units"))


def _weighted_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    sales = join_lookup(
        lines,
        with_order_amount(orders).withColumnRenamed("id", "order_id"),
        ["order_id"],
    )
    return sales.select("sku", "amount", (F.col("units") * F.col(WEIGHT)).alias(WEIGHT))


def _weighted_totals(sales: DataFrame) -> DataFrame:
    weight, amount = F.col(WEIGHT), F.col("amount")
    return sales.groupBy("sku").agg(
        F.sum(weight).alias("total_sales"),
        F.sum(F.when(amount.isNotNull(), weight).otherwise(0)).alias("priced_sales"),
        total(weight * amount).alias("revenue"),
    )
