"""Materialized views over the feeds, maintained incrementally for both inserts and updates.

Spark's streaming aggregations and joins cannot retract a row when a later record updates it. These
jobs store the latest row per key in a state table, compute each batch's changes, and rewrite only
the affected view rows. Every table is bucketed by its lookup columns, so a small batch scans only
a small part of it.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.functions.money import total
from tillworks.functions.times import period_index, utc_hour_start
from tillworks.operators.generated import explode_range
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null, latest_per_key, union_all
from tillworks.plans.feeds import KEY, get_keyed_records, state_table
from tillworks.reports.customers import VISIT_GAP, sessionize_orders
from tillworks.reports.sales import with_order_amount
from tillworks.session import run_concurrently
from tillworks.storage.changes import (
    WEIGHT,
    add_to_totals,
    apply_changes,
    compute_pending_changes,
)
from tillworks.storage.dataset import Dataset
from tillworks.storage.scratch import materialize
from tillworks.storage.table import Table
from tillworks.streaming.batches import foreach_batch

SKU_UNITS = "sku_units"
STORE_HOURS = "store_hours"
CUSTOMER_VISITS = "customer_visits"
ITEM_MATCHES = "item_matches"
_ORDER_ITEMS_INDEX = f"{ITEM_MATCHES}_index"


def count_sku_units(dataset: Dataset, item_feed: DataFrame) -> DataStreamWriter:
    """Maintain ``sku_units``: items per SKU, counting each item once under its latest SKU."""

    def update_views(changes: DataFrame) -> list[Table]:
        totals = dataset.table(SKU_UNITS, ["sku"], lookup_by=["sku"])
        return [_increment_totals(totals, changes, units=F.sum(WEIGHT))]

    return _maintain_views(dataset, item_feed, f"{SKU_UNITS}_items", update_views)


def aggregate_store_hours(dataset: Dataset, order_feed: DataFrame) -> DataStreamWriter:
    """Maintain ``store_hours``: order count and revenue by store and hour.

    An updated order is reassigned to its latest store and hour.
    """

    def update_views(changes: DataFrame) -> list[Table]:
        valid_changes = with_order_amount(changes).filter(all_not_null("ordered_at"))
        hourly = valid_changes.withColumn("hour_start", utc_hour_start("ordered_at"))
        totals = dataset.table(
            STORE_HOURS, ["store_id", "hour_start"], lookup_by=["store_id"]
        )
        return [
            _increment_totals(
                totals, hourly, order_count=F.sum(WEIGHT), revenue=_weighted_amount()
            )
        ]

    return _maintain_views(dataset, order_feed, f"{STORE_HOURS}_orders", update_views)


def track_visits(
    dataset: Dataset, order_feed: DataFrame, gap: timedelta = VISIT_GAP
) -> DataStreamWriter:
    """Maintain ``customer_visits``. Late orders can merge visits, and updates can split them.

    Time is divided into periods the length of the session gap. A change can affect only visits that
    overlap its period or an adjacent one, so only those are recomputed, regardless of how many
    orders the customer has.
    """
    gap_micros = gap // timedelta(microseconds=1)
    period_key = ["customer_id", "period"]
    start_period = period_index("visit_start", gap_micros)
    end_period = period_index("visit_end", gap_micros)

    def update_views(changes: DataFrame) -> list[Table]:
        valid_changes = with_order_amount(changes).filter(
            all_not_null("customer_id", "ordered_at")
        )
        valid_changes = valid_changes.withColumn(
            "period", period_index("ordered_at", gap_micros)
        )
        totals_by_time = dataset.table(
            f"{CUSTOMER_VISITS}_times",
            [*period_key, "ordered_at"],
            lookup_by=period_key,
        )
        totals_by_time = _increment_totals(
            totals_by_time,
            valid_changes,
            orders=F.sum(WEIGHT),
            spend=_weighted_amount(),
        )

        visits = dataset.table(
            CUSTOMER_VISITS, ["customer_id", "visit_start"], lookup_by=period_key[:1]
        )
        if not visits.segments:
            return [
                totals_by_time,
                visits.put(sessionize_orders(totals_by_time.read(), gap)),
            ]
        existing_visits = visits.lookup(valid_changes.select("customer_id")).select(
            *visits.key, "visit_end"
        )
        visit_periods = explode_range(
            existing_visits, "period", start_period - 1, end_period + 1
        )
        changed_periods = valid_changes.select(*period_key).distinct()
        affected_visits = materialize(
            visit_periods.join(changed_periods, period_key, "left_semi")
            .drop("period")
            .distinct()
        )
        affected_periods = changed_periods.union(
            explode_range(affected_visits, "period", start_period, end_period).select(
                *period_key
            )
        )
        recomputed_visits = sessionize_orders(
            totals_by_time.lookup(affected_periods), gap
        )
        return [
            totals_by_time,
            visits.replace_keys(affected_visits.select(*visits.key), recomputed_visits),
        ]

    return _maintain_views(
        dataset, order_feed, f"{CUSTOMER_VISITS}_orders", update_views
    )


def match_items(
    dataset: Dataset,
    stored_orders: DataFrame,
    item_feed: DataFrame,
    order_feed: DataFrame,
) -> DataStreamWriter:
    """Maintain ``item_matches``: a left join of the feed's items to their orders.

    Either side may arrive first; an item stays unmatched until its order arrives. Orders missing
    from the feed fall back to ``stored_orders``, which is read once, at the start. ``seq`` comes
    from the item's latest record.
    """
    new_items = get_keyed_records(item_feed).withColumnRenamed(KEY, "item_id")
    new_orders = get_keyed_records(order_feed)

    def process_batch(batch_df: DataFrame) -> None:
        sent_items = batch_df.filter(all_not_null("item_id")).select(*new_items.columns)
        sent_orders = batch_df.filter(all_not_null(KEY)).select(*new_orders.columns)
        matches = dataset.table(ITEM_MATCHES, ["item_id"], lookup_by=["item_id"])
        # Changing an item's order leaves a stale index entry, which only causes a redundant rejoin.
        index = dataset.table(
            _ORDER_ITEMS_INDEX, ["order_id", "item_id"], lookup_by=["order_id"]
        )
        orders = state_table(dataset, f"{ITEM_MATCHES}_orders")
        orders = orders if orders.segments else orders.overwrite(stored_orders)
        affected_items, orders, index = run_concurrently(
            dataset.spark,
            [
                partial(_get_affected_items, matches, index, sent_items, sent_orders),
                partial(orders.merge, sent_orders),
                partial(index.merge, sent_items.select(*index.key)),
            ],
        )
        matching_orders = orders.lookup(
            affected_items.select(F.col("order_id").alias(KEY))
        ).drop("seq")
        dataset.commit(
            orders, index, matches.put(_join_orders(affected_items, matching_orders))
        )

    return foreach_batch(union_all([new_items, new_orders]), process_batch)


def _maintain_views(
    dataset: Dataset,
    feed: DataFrame,
    state_name: str,
    update_views: Callable[[DataFrame], list[Table]],
) -> DataStreamWriter:
    """Apply each batch's changes to the state table and its views, and commit them atomically."""

    def process_batch(batch_df: DataFrame) -> None:
        state = state_table(dataset, state_name)
        changes = materialize(
            compute_pending_changes(state, get_keyed_records(batch_df))
        )
        write_tasks = [
            partial(apply_changes, state, changes),
            partial(update_views, changes),
        ]
        state, views = run_concurrently(dataset.spark, write_tasks)
        dataset.commit(state, *views)

    return foreach_batch(feed, process_batch)


def _increment_totals(totals: Table, changes: DataFrame, **sums: Column) -> Table:
    """Aggregate changes by key and add them to ``totals``. The first sum must be the row count."""
    agg_exprs = (expr.alias(name) for name, expr in sums.items())
    return add_to_totals(
        totals, changes.groupBy(*totals.key).agg(*agg_exprs), count=next(iter(sums))
    )


def _weighted_amount() -> Column:
    return total(F.col(WEIGHT) * F.col("amount"))


def _get_affected_items(
    matches: Table, index: Table, sent_items: DataFrame, sent_orders: DataFrame
) -> DataFrame:
    """Return the latest record for each item in the batch or linked to an order in the batch."""
    versions = [sent_items]
    if matches.segments:
        order_items = index.lookup(sent_orders.select(F.col(KEY).alias("order_id")))
        affected_ids = sent_items.select("item_id").union(
            materialize(order_items.select("item_id"))
        )
        versions.append(matches.lookup(affected_ids).select(*sent_items.columns))
    return materialize(latest_per_key(union_all(versions), ["item_id"], ["seq"]))


def _join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    order_lookup = orders.select(F.lit(True).alias("matched"), "*").withColumnRenamed(
        KEY, "order_id"
    )
    joined = join_lookup(items, order_lookup, ["order_id"], "left")
    return joined.withColumn("matched", F.col("matched").isNotNull())
