"""Supply usage and cost reports. Each sale consumes one unit of every supply for its SKU.

``sku_sales_df`` is the output of ``sales.sku_sales``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import format_yes_no
from tillworks.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    parse_money,
    percent,
    total,
)
from tillworks.functions.times import utc_date, utc_midnight
from tillworks.operators.joins import join_lookup
from tillworks.operators.ranking import top_n
from tillworks.reports.sales import get_sales
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize

TOP_SUPPLIES = 15


def with_supply_cost(supplies: DataFrame) -> DataFrame:
    """Parse the cost into a decimal ``supply_cost`` and alias columns to avoid join collisions."""
    return supplies.select(
        F.col("id").alias("supply_id"),
        F.col("name").alias("supply_name"),
        "sku",
        parse_money("cost").alias("supply_cost"),
        "perishable",
    )


def unit_costs(supplies: DataFrame) -> DataFrame:
    """Sum supply costs into a ``unit_cost`` per SKU."""
    return (
        with_supply_cost(supplies)
        .groupBy("sku")
        .agg(total("supply_cost").alias("unit_cost"))
    )


def supply_usage(sku_sales_df: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return units sold, customer count and total cost per supply, including unsold supplies."""
    units_sold = zero_if_null("total_sales")
    return join_lookup(
        with_supply_cost(supplies), sku_sales_df, ["sku"], "left"
    ).select(
        "supply_id",
        "supply_name",
        "sku",
        F.col("supply_cost").alias("unit_cost"),
        "perishable",
        format_yes_no("perishable").alias("perishable_label"),
        units_sold.alias("units_sold"),
        zero_if_null("unique_customers").alias("customers_reached"),
        (units_sold * F.col("supply_cost")).cast(TOTAL_TYPE).alias("total_cost"),
    )


def supply_performance(
    sku_sales_df: DataFrame, supplies: DataFrame, limit: int = TOP_SUPPLIES
) -> DataFrame:
    """Rank the top supplies by units sold. Invalid order totals do not affect the result."""
    usage_df = supply_usage(sku_sales_df, supplies)
    return top_n(usage_df, limit, "units_sold", ["sku", "supply_id"]).drop("supply_id")


def perishable_comparison(sku_sales_df: DataFrame, supplies: DataFrame) -> DataFrame:
    """Aggregate supply and SKU counts, usage and cost by ``perishable`` (true, false or null)."""
    by_perishable = supply_usage(sku_sales_df, supplies).groupBy("perishable")
    return by_perishable.agg(
        F.count("*").alias("supply_count"),
        F.count_distinct("sku").alias("sku_count"),
        F.sum("units_sold").alias("units_used"),
        total("total_cost").alias("total_cost"),
    )


def supply_utilization(sku_sales_df: DataFrame, supplies: DataFrame) -> DataFrame:
    """Return the percentage of all sales that use each supply."""
    units_df = materialize(sku_sales_df.select("sku", "total_sales"))
    total_units = units_df.agg(F.sum("total_sales")).scalar()
    return (
        join_lookup(with_supply_cost(supplies), units_df, ["sku"], "left")
        .select(
            "supply_id",
            "supply_name",
            "sku",
            zero_if_null("total_sales").alias("units_sold"),
        )
        .withColumn("utilization_pct", percent(F.col("units_sold"), total_units))
    )


def weekly_usage(shop: Shop, start_date: date, weeks: int) -> DataFrame:
    """Return mean, stddev and peak weekly usage per supply. Weeks without sales count as zero."""
    start = utc_midnight(start_date)
    end = utc_midnight(start_date + timedelta(weeks=weeks))
    order_date = utc_date("ordered_at")
    week_start = F.date_sub(
        order_date, F.datediff(order_date, F.lit(start_date)) % 7
    ).alias("week")
    sales_df = get_sales(shop).filter(
        (F.col("ordered_at") >= start) & (F.col("ordered_at") < end)
    )

    units = F.col("count").cast("decimal(18,0)")
    sku_stats_df = (
        sales_df.groupBy("sku", week_start)
        .count()
        .groupBy("sku")
        .agg(
            F.sum("count").alias("units"),
            F.count("*").cast("int").alias("active_weeks"),
            (weeks * F.sum(units * units) - F.sum(units) * F.sum(units)).alias(
                "spread"
            ),
            F.max("count").alias("peak_units"),
            F.min_by("week", F.struct(-F.col("count"), "week")).alias("peak_week"),
        )
    )
    return join_lookup(
        with_supply_cost(shop.supplies), sku_stats_df, ["sku"], "left"
    ).select(
        "supply_id",
        "sku",
        "perishable",
        zero_if_null("units").alias("units"),
        zero_if_null("active_weeks").alias("active_weeks"),
        (zero_if_null("units") / weeks).alias("mean_units"),
        (F.sqrt(zero_if_null("spread")) / weeks).alias("stddev_units"),
        zero_if_null("peak_units").alias("peak_units"),
        "peak_week",
    )
