"""Cost of sales at point-in-time and current supply prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import TOTAL_TYPE, zero_if_null, parse_money, total
from tillworks.functions.times import utc_month
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null, latest_per_key, union_all
from tillworks.operators.ordered import PrecedingMax, GroupSum, RunningSum, in_order
from tillworks.operators.tasks import spread
from tillworks.sources.endpoints import ORIGIN, SUPPLIES
from tillworks.sources.records import (
    extract_object_records,
    filter_by_endpoints,
    typed_columns,
)
from tillworks.storage.scratch import materialize, materialize_with_metric


def compute_historical_costs(
    sales: DataFrame, stored_supplies: DataFrame, pages: DataFrame
) -> DataFrame:
    """Compute ``units`` sold, ``cost_then``, ``cost_now`` and ``cost_change`` per SKU and month.

    A sale's point-in-time cost uses the stored supplies and the pages fetched up to its order time.
    To avoid joining sales to supply versions, sales are grouped into lots of equal unit cost and
    unioned with the cost changes. A running sum of the changes per SKU gives each lot's unit cost.
    """
    changes = materialize(
        _cost_changes(stored_supplies, pages).filter(F.col("change") != 0)
    )
    events, event_count = materialize_with_metric(
        union_all([_group_sales_into_lots(sales, changes), changes]), F.count("*")
    )
    change = zero_if_null("change")
    units = F.col("units")
    priced_events = in_order(
        events,
        ["sku"],
        ["at", units.isNotNull()],
        then=RunningSum(change),
        now=GroupSum(change),
    )
    cost_aggs = (
        total(units * F.col(name).cast(TOTAL_TYPE)).alias(f"cost_{name}")
        for name in ("then", "now")
    )
    # There is nearly one group per lot, too many to hold in memory alongside the sorted events.
    priced_lots = spread(
        priced_events.filter(units.isNotNull()), ["sku", "at"], event_count
    )
    by_sku_month = priced_lots.groupBy("sku", utc_month("at").alias("order_month"))
    return by_sku_month.agg(F.sum(units).alias("units"), *cost_aggs).withColumn(
        "cost_change", (F.col("cost_now") - F.col("cost_then")).cast(TOTAL_TYPE)
    )


def _group_sales_into_lots(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Group ``units`` sold into lots by SKU, month and cost, with ``at`` as the first sale time.

    Sales before a month's first cost change form one lot, and sales at or after its last change
    form another. Only the sales in between are grouped by timestamp.
    """
    event_time = F.col("at")
    join_keys = ["sku", "month"]
    month = utc_month(event_time).alias("month")
    change_ranges = (
        changes.filter(all_not_null(event_time))
        .groupBy("sku", month)
        .agg(
            F.min(event_time).alias("first_change"),
            F.max(event_time).alias("last_change"),
        )
    )
    valid_sales = sales.filter(all_not_null("sku", "ordered_at")).withColumnRenamed(
        "ordered_at", "at"
    )
    # Avoid a broadcast: the ranges grow with the catalog and would add to the sales join's memory use.
    joined_df = join_lookup(
        valid_sales.select("sku", event_time, month),
        change_ranges.hint("merge"),
        join_keys,
        "left",
    )
    lot_key = F.when(
        event_time >= F.col("first_change"), F.least(event_time, "last_change")
    )
    lots = joined_df.groupBy(*join_keys, lot_key).agg(
        F.min(event_time).alias("at"), F.count("*").alias("units")
    )
    return lots.select("sku", "at", "units")


def _cost_changes(stored_supplies: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the unit cost ``change`` per SKU and fetch time (``at``, null for stored costs).

    A record takes effect only if its version is newer than all those fetched before it. It then
    retracts the cost of the record it supersedes, which may belong to a different SKU.
    """
    records = extract_object_records(
        filter_by_endpoints(pages, [SUPPLIES]), keep=["fetched_at"]
    )
    incoming_supplies = records.select(
        *typed_columns(SUPPLIES), *ORIGIN, F.col("fetched_at").alias("at")
    )
    version = F.struct(
        *ORIGIN, "sku", zero_if_null(parse_money("cost")).alias("cost")
    ).alias("version")
    versions = union_all(
        [stored_supplies, incoming_supplies.filter(all_not_null("id"))]
    ).select("id", "at", version)
    versions = materialize(latest_per_key(versions, ["id", "at"], ["version"]))

    new, old = F.col("version"), F.col("old")
    version_pairs = in_order(versions, ["id"], ["at"], old=PrecedingMax(new))
    addition = (new["sku"], new["cost"])
    retraction = (old["sku"], -old["cost"])
    deltas = F.stack(F.lit(2), *addition, *retraction).alias("sku", "change")
    changes = (
        version_pairs.filter(old.isNull() | (new > old))
        .select("at", deltas)
        .filter(all_not_null("sku"))
    )
    return changes.groupBy("sku", "at").agg(total("change").alias("change"))
