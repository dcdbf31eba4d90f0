"""Store performance reports. Unlike in the product reports, each order is counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import (
    TOTAL_TYPE,
    compute_included_tax,
    zero_if_null,
    parse_money,
    parse_rate,
    percent,
    total,
)
from tillworks.functions.times import MICROS_PER_HOUR, period_index, utc_date, utc_month
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null
from tillworks.reports.sales import with_order_amount, get_sales
from tillworks.reports.supplies import unit_costs
from tillworks.sources.inputs import Shop


def store_performance(shop: Shop) -> DataFrame:
    """Compute order count, revenue and revenue rank per store.

    Stores with no orders are included. Ties share a rank.
    """
    store_revenue = _aggregate_revenue(shop.orders, "store_id")
    stores = shop.stores.select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name")
    )
    metrics = stores.join(store_revenue, "store_id", "left").withColumns(
        {"order_count": zero_if_null("order_count"), "revenue": zero_if_null("revenue")}
    )
    # An unpartitioned window is safe here: it has one row per store, regardless of order volume.
    return metrics.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc("revenue")))
    )


def monthly_profit(shop: Shop) -> DataFrame:
    """Compute revenue, included tax, supply cost and profit per store and month.

    Tax and profit are null if the store's tax rate cannot be parsed as a plain decimal fraction.
    """
    group_keys = ["store_id", "order_month"]
    order_month = utc_month("ordered_at").alias("order_month")
    monthly_revenue = _aggregate_revenue(
        shop.orders.filter(all_not_null("ordered_at")), "store_id", order_month
    )
    grouped_sales = get_sales(shop).groupBy("store_id", order_month, "sku")
    costs = (
        join_lookup(grouped_sales.count(), unit_costs(shop.supplies), ["sku"])
        .groupBy(*group_keys)
        .agg(total(F.col("count") * F.col("unit_cost")).alias("supply_cost"))
    )
    rates = shop.stores.select(
        F.col("id").alias("store_id"), parse_rate("tax_rate").alias("rate")
    )

    revenue = F.col("revenue")
    supply_cost = zero_if_null("supply_cost")
    tax = compute_included_tax(revenue, F.col("rate"))
    return (
        monthly_revenue.join(costs, group_keys, "left")
        .join(rates, "store_id")
        .select(
            *group_keys,
            "order_count",
            revenue,
            tax.alias("tax"),
            supply_cost.alias("supply_cost"),
            (revenue - tax - supply_cost).cast(TOTAL_TYPE).alias("profit"),
        )
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Compute daily store revenue, 7-day rolling sum, running total and week-over-week change."""
    valid_orders = orders.filter(all_not_null("ordered_at")).withColumn(
        "order_date", utc_date("ordered_at")
    )
    # Each window partition has at most one row per calendar day, regardless of order volume.
    window = Window.partitionBy("store_id").orderBy(F.unix_date("order_date"))
    revenue = F.sum("revenue")
    trends = {
        "revenue_7d": revenue.over(window.rangeBetween(-6, 0)),
        "revenue_to_date": revenue.over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        ),
        "week_change": F.col("revenue")
        - zero_if_null(revenue.over(window.rangeBetween(-7, -7))),
    }
    daily = _aggregate_revenue(valid_orders, "store_id", "order_date")
    return daily.withColumns(
        {name: trend.cast(TOTAL_TYPE) for name, trend in trends.items()}
    )


def same_store_growth(shop: Shop) -> DataFrame:
    """Compute monthly year-over-year revenue growth, excluding new stores.

    A store is included if it was open at the start of the prior-year month and has orders in both
    months.
    """
    valid_orders = shop.orders.filter(all_not_null("ordered_at"))
    monthly = _aggregate_revenue(
        valid_orders, "store_id", utc_month("ordered_at").alias("order_month")
    )
    # Subtract one microsecond to get the last month that began before the store opened.
    last_closed = utc_month(F.timestamp_micros(F.unix_micros("opened_at") - 1))
    openings = shop.stores.select(
        F.col("id").alias("store_id"), last_closed.alias("last_closed")
    )
    full_months = monthly.join(openings, "store_id").filter(
        F.col("order_month") > F.col("last_closed")
    )

    window = Window.partitionBy("store_id", F.month("order_month")).orderBy(
        F.year("order_month")
    )
    prior_year = F.first(F.struct("order_count", "revenue")).over(
        window.rangeBetween(-1, -1)
    )
    revenue = F.col("revenue")
    revenue_before = F.col("revenue_before")
    return (
        full_months.withColumn("earlier", prior_year)
        .filter(all_not_null("earlier"))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("stores"),
            F.sum("order_count").alias("orders"),
            F.sum("earlier.order_count").alias("orders_before"),
            total("revenue").alias("revenue"),
            total("earlier.revenue").alias("revenue_before"),
        )
        .withColumn(
            "growth_pct", percent(revenue - revenue_before, F.abs(revenue_before))
        )
    )


def daily_revenue_by_payment_method(
    orders: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Aggregate orders, revenue, tips and discounts by store, day and payment method.

    Each order is counted once. ``orders`` must also have ``payment__method`` and ``tip`` columns,
    and ``discounts`` must have ``parent_id`` (the order id) and ``amount``. All monetary inputs are
    strings.
    """
    by_order = discounts.groupBy(F.col("parent_id").alias("id"))
    order_discounts = by_order.agg(total(parse_money("amount")).alias("discount"))
    day = utc_date("ordered_at")
    method = F.col("payment__method")
    return (
        with_order_amount(orders)
        .join(order_discounts, "id", "left")
        .groupBy("store_id", day.alias("order_date"), method.alias("payment_method"))
        .agg(
            F.count("*").alias("order_count"),
            total("amount").alias("revenue"),
            total(parse_money("tip")).alias("tips"),
            total("discount").alias("discounts"),
            F.count("discount").alias("discounted_orders"),
        )
    )


def refund_rates(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate revenue and ``refunded`` and ``pending`` amounts for each store id in ``orders``.

    A refund counts as paid if ``approved`` is true and as pending if it is null. Declined refunds
    and refunds with no matching order are excluded.
    """
    refund_amount = parse_money("amount")
    approved = F.col("approved")
    order_refunds = refunds.groupBy(F.col("order_id").alias("id")).agg(
        F.bool_or(approved).alias("is_refunded"),
        F.sum(F.when(approved, refund_amount)).alias("refunded"),
        F.sum(F.when(approved.isNull(), refund_amount)).alias("pending"),
    )
    revenue = F.col("revenue")
    refunded = F.col("refunded")
    return (
        with_order_amount(orders)
        .join(order_refunds, "id", "left")
        .groupBy("store_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_refunded").alias("refunded_orders"),
            total("amount").alias("revenue"),
            total("refunded").alias("refunded"),
            total("pending").alias("pending"),
        )
        .withColumn("net_revenue", (revenue - refunded).cast(TOTAL_TYPE))
        .withColumn("refunded_pct", percent(refunded, revenue))
    )


def peak_hours(shop: Shop) -> DataFrame:
    """Rank all 168 hours of the week by order count for each store. Monday is weekday 1."""
    counts = shop.orders.groupBy(
        "store_id",
        (F.weekday(utc_date("ordered_at")) + 1).alias("weekday"),
        F.pmod(period_index("ordered_at", MICROS_PER_HOUR), 24)
        .cast("int")
        .alias("hour_of_day"),
    ).count()
    slots = (
        shop.stores.select(F.col("id").alias("store_id"))
        .withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    order_count = zero_if_null("count")
    window = Window.partitionBy("store_id")
    return slots.join(counts, slots.columns, "left").select(
        *slots.columns,
        order_count.alias("order_count"),
        percent(order_count, F.sum(order_count).over(window)).alias("share_pct"),
        F.rank().over(window.orderBy(order_count.desc())).alias("slot_rank"),
    )


def _aggregate_revenue(orders: DataFrame, *group_by: Column | str) -> DataFrame:
    grouped = with_order_amount(orders).groupBy(*group_by)
    return grouped.agg(
        F.count("*").alias("order_count"), total("amount").alias("revenue")
    )
