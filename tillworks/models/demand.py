"""Product-level demand forecasting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null
from tillworks.functions.times import utc_date
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null
from tillworks.reports.sales import get_sales
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize

# Exponential decay: product sales are sparse, so they need a longer half-life than chain totals.
PRODUCT_HALF_LIFE_DAYS = 120
CHAIN_HALF_LIFE_WEEKS = 4
MIN_HISTORY_DAYS = 28

# A day is an outlier if it outsells the same weekday of nearby weeks by more than this factor.
SPIKE_FACTOR = 2


def forecast_demand(shop: Shop, start_date: date, days: int = 28) -> DataFrame:
    """Forecast daily units for ``days`` days from ``start_date``, for each product sold before it.

    The recent chain-wide sales level for each weekday is allocated to products in proportion to
    their long-run sales rates. Outliers such as bulk orders are capped, as they are not expected
    to recur.

    For evaluation, ``actual_units`` holds the actual sales, and ``baseline_units`` holds a seasonal
    naive forecast: the sales on the same weekday in the week before ``start_date``.
    """
    day, units = F.col("day"), F.col("units")
    day_offset = F.datediff(utc_date("ordered_at"), F.lit(start_date)).alias("day")
    by_sku_and_day = (
        get_sales(shop)
        .filter(all_not_null("sku") & (day_offset < days))
        .groupBy("sku", day_offset)
    )
    daily_sales = materialize(by_sku_and_day.agg(F.count("*").alias("units")))
    history = daily_sales.filter(day < 0)
    chain_sales = materialize(_aggregate_chain_daily_sales(history))

    adjusted_units = units * F.col("usual") / F.col("sold")
    rate = _exponential_weighted_mean(
        adjusted_units, -day - 1, PRODUCT_HALF_LIFE_DAYS, MIN_HISTORY_DAYS
    )
    product_rates = (
        join_lookup(history, chain_sales, ["day"])
        .groupBy("sku")
        .agg(rate.alias("rate"))
    )
    level = _exponential_weighted_mean(
        F.col("usual"), F.floor((-day - 1) / 7), CHAIN_HALF_LIFE_WEEKS
    )
    weekday_levels = chain_sales.groupBy(F.pmod(day, 7).alias("weekday")).agg(
        level.alias("level")
    )
    level_map = weekday_levels.agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "level")))
    )
    product_share = F.col("rate") / product_rates.agg(F.sum("rate")).scalar()
    forecast = zero_if_null(
        product_share * F.try_element_at(level_map.scalar(), day % 7)
    )

    actuals = daily_sales.filter(day >= -7).groupBy("sku")
    actuals = actuals.agg(
        F.map_from_entries(F.collect_list(F.struct(day, units))).alias("sold")
    )
    return (
        product_rates.join(actuals, "sku", "left")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "sku",
            F.date_add(F.lit(start_date), day).alias("forecast_date"),
            F.when(F.col("rate") > 0, forecast).otherwise(0.0).alias("forecast_units"),
            zero_if_null(F.try_element_at("sold", day)).alias("actual_units"),
            zero_if_null(F.try_element_at("sold", day % 7 - 7)).alias("baseline_units"),
        )
    )


def _aggregate_chain_daily_sales(daily_sales: DataFrame) -> DataFrame:
    """Return total units ``sold`` per day, and the total capped for weekday spikes (``usual``)."""
    weekday_window = Window.partitionBy(F.pmod("day", 7)).orderBy("day")
    nearby_weeks_max = F.greatest(
        *(F.lag("sold", offset).over(weekday_window) for offset in (-2, -1, 1, 2))
    )
    totals = daily_sales.groupBy("day").agg(F.sum("units").alias("sold"))
    return totals.withColumn("usual", F.least("sold", SPIKE_FACTOR * nearby_weeks_max))


def _exponential_weighted_mean(
    units: Column, age: Column, half_life: float, min_periods: int = 1
) -> Column:
    """Aggregate to an exponentially weighted mean per period, starting from the oldest period.

    Periods without sales count as zero.
    """
    decay = 0.5 ** (1 / half_life)
    periods = F.greatest(F.max(age) + 1, F.lit(min_periods))
    return F.sum(units * F.pow(decay, age)) * (1 - decay) / (1 - F.pow(decay, periods))
