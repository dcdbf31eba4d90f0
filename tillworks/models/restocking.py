"""Compute supply order quantities that balance overstock costs against lost sales."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import TOTAL_TYPE, zero_if_null
from tillworks.functions.times import utc_date, utc_midnight
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null, union_all
from tillworks.operators.tasks import spread
from tillworks.reports.sales import order_lines
from tillworks.reports.supplies import with_supply_cost, unit_costs
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize, materialize_with_metric

# Weekly holding cost of an unused durable supply, as a share of its cost. Perishables lose it all.
HOLDING_COST_SHARE = 0.02

# Upper bound on the floating-point error in a sum of probabilities.
_TOLERANCE = 1e-9


def build_restock_plan(
    shop: Shop, week_start: date, half_life_weeks: float = 26
) -> DataFrame:
    """Compute order quantities per store and supply for the week starting on ``week_start``.

    Uses the newsvendor model. The underage cost is the product's margin. The overage cost is the
    supply's cost if it is (or may be) perishable, and a holding cost otherwise. ``service_level``
    is underage / (underage + overage), and the order quantity is that quantile of the store's
    weekly sales. All earlier weeks are used, with weights that halve every ``half_life_weeks``.

    Returns a row for every supply of every product a store has ever sold, even if the quantity is
    zero. A missing row means the store has never used that supply and should not order it.
    """
    past_orders = shop.orders.filter(F.col("ordered_at") < utc_midnight(week_start))
    lines, line_count = materialize_with_metric(
        order_lines(shop.with_tables(orders=past_orders)), F.count("*")
    )
    demand = _compute_weekly_demand(
        lines, line_count, shop.stores, week_start, 0.5 ** (1 / half_life_weeks)
    )
    products = materialize(
        demand.join(_compute_unit_margins(lines, shop.supplies), "sku", "left")
    )

    # Explode supplies per store before the join so that it is partitioned for its actual size.
    stores_by_sku = products.groupBy("sku").agg(
        F.collect_list("store_id").alias("stores")
    )
    store_supplies = join_lookup(
        with_supply_cost(shop.supplies).drop("supply_name"), stores_by_sku, ["sku"]
    )
    store_supplies = store_supplies.withColumn("store_id", F.explode("stores")).drop(
        "stores"
    )

    order_units = F.col("order_units")
    mean_units = F.col("mean_units")
    expected_use = F.col("expected_use")
    return (
        spread(store_supplies, ["store_id", "sku"], line_count)
        .join(products, ["store_id", "sku"])
        .withColumn("service_level", _service_level())
        .withColumn("order_units", _demand_quantile(F.col("service_level")))
        .withColumn("mean_units", _expected_value(lambda units: units))
        .withColumn(
            "expected_use", _expected_value(lambda units: F.least(units, order_units))
        )
        .select(
            "store_id",
            "supply_id",
            "sku",
            "perishable",
            mean_units,
            "service_level",
            order_units,
            (order_units * F.col("supply_cost")).cast(TOTAL_TYPE).alias("order_cost"),
            (order_units - expected_use).alias("expected_left"),
            (mean_units - expected_use).alias("expected_short"),
        )
    )


def project_stock(
    plan: DataFrame, stock_counts: DataFrame, shelf_lives: DataFrame
) -> DataFrame:
    """Compare a ``build_restock_plan`` result with stock counts to get ``to_order`` and spoilage.

    Returns a row for each store and supply that is planned or counted. ``on_hand`` is the sum of
    the positive shelf counts, and ``days_of_cover`` is how long it lasts at mean daily usage.
    ``expected_spoiled`` is the stock remaining after the shortest positive shelf life, assuming
    all stock is fresh. It is null if no positive shelf life is given.
    """
    valid_counts = stock_counts.filter(
        all_not_null("store_id", "supply_id") & (F.col("units") > 0)
    )
    stock = (
        union_all([plan, valid_counts])
        .groupBy("store_id", "supply_id")
        .agg(
            zero_if_null(F.sum("units")).alias("on_hand"),
            zero_if_null(F.sum("order_units")).alias("needed"),
            zero_if_null(F.sum("mean_units") / 7).alias("daily_use"),
        )
    )
    on_hand = F.col("on_hand")
    daily_use = F.col("daily_use")
    shelf_life = F.col("shelf_life_days")
    by_supply = shelf_lives.filter(shelf_life > 0).groupBy("supply_id")
    min_shelf_lives = by_supply.agg(F.min(shelf_life).alias("shelf_life_days"))
    return join_lookup(stock, min_shelf_lives, ["supply_id"], "left").withColumns(
        {
            "to_order": F.greatest(F.col("needed") - on_hand, F.lit(0)),
            "days_of_cover": F.try_divide(on_hand, daily_use),
            "expected_spoiled": F.when(
                shelf_life > 0, F.greatest(on_hand - daily_use * shelf_life, F.lit(0))
            ),
        }
    )


def _compute_weekly_demand(
    lines: DataFrame, line_count: int, stores: DataFrame, end_date: date, decay: float
) -> DataFrame:
    """Build the ``weekly`` demand distribution per store and SKU, in ascending order of units.

    Only weeks with sales are listed. The remaining probability mass belongs to zero-sales weeks
    since the store opened, or since its first order if the opening date is unknown.
    """

    def weeks_before_end(timestamp_col: str) -> Column:
        return F.ceil(F.datediff(F.lit(end_date), utc_date(timestamp_col)) / 7).cast(
            "int"
        )

    week, age = F.col("week"), F.col("age")
    with_week = lines.withColumn("week", weeks_before_end("ordered_at"))
    week_key = ["store_id", "sku", "week"]
    weekly_sales = (
        spread(with_week, week_key, line_count)
        .groupBy(*week_key)
        .agg(F.sum("units").alias("units"))
    )
    first_orders = lines.groupBy("store_id").agg(
        F.min("ordered_at").alias("first_order")
    )
    store_ages = first_orders.join(stores, F.col("store_id") == F.col("id")).select(
        "store_id",
        F.coalesce(
            weeks_before_end("opened_at"), weeks_before_end("first_order")
        ).alias("age"),
    )

    weight = F.pow(decay, week - 1)
    open_weeks = F.greatest(age, F.lit(1))
    open_weight = (
        open_weeks if decay == 1 else (1 - F.pow(decay, open_weeks)) / (1 - decay)
    )
    total_weight = open_weight + F.sum(F.when(week > open_weeks, weight).otherwise(0))
    weighted_weeks = F.sort_array(
        F.collect_list(F.struct("units", weight.alias("chance")))
    )
    with_age = spread(
        join_lookup(weekly_sales, store_ages, ["store_id"]),
        ["store_id", "sku"],
        line_count,
    )
    by_store_sku = with_age.groupBy("store_id", "sku", age)
    distribution = F.transform(
        "weeks", lambda w: w.withField("chance", w["chance"] / F.col("all_weeks"))
    )
    return by_store_sku.agg(
        weighted_weeks.alias("weeks"), total_weight.alias("all_weeks")
    ).select("store_id", "sku", distribution.alias("weekly"))


def _expected_value(func: Callable[[Column], Column]) -> Column:
    """Return the expected value of ``func(units)``, treating it as zero for weeks without sales."""
    return F.aggregate(
        "weekly",
        F.lit(0.0),
        lambda acc, week: acc + week["chance"] * func(week["units"]),
    )


def _demand_quantile(probability: Column) -> Column:
    """Return the smallest quantity that covers weekly demand with the given probability."""

    def accumulate(acc: Column, week: Column) -> Column:
        updated = week.withField("chance", acc["chance"] + week["chance"])
        return F.when(acc["chance"] < probability - _TOLERANCE, updated).otherwise(acc)

    zero_sales_prob = 1 - _expected_value(lambda _: F.lit(1))
    initial = F.struct(
        F.lit(0).cast("bigint").alias("units"), zero_sales_prob.alias("chance")
    )
    return F.aggregate("weekly", initial, accumulate)["units"]


def _compute_unit_margins(lines: DataFrame, supplies: DataFrame) -> DataFrame:
    """Compute each SKU's margin: its mean per-unit share of order totals minus its supply costs."""
    revenue = F.sum(F.col("amount") * F.col("units") / F.col("order_units"))
    by_sku = lines.filter(all_not_null("amount")).groupBy("sku")
    prices = by_sku.agg((revenue / F.sum("units")).alias("price"))
    margin = (F.col("price") - F.col("unit_cost")).cast("double").alias("margin")
    return prices.join(unit_costs(supplies), "sku").select("sku", margin)


def _service_level() -> Column:
    """Return the optimal in-stock probability, or 0.5 if the margin or cost is unknown."""
    margin = F.col("margin")
    loss_rate = F.when(~F.col("perishable"), HOLDING_COST_SHARE).otherwise(1.0)
    overage_cost = (
        F.greatest(F.col("supply_cost").cast("double"), F.lit(0.0)) * loss_rate
    )
    return (
        F.when(margin.isNull() | F.col("supply_cost").isNull(), 0.5)
        .when(margin > 0, margin / (margin + overage_cost))
        .otherwise(0.0)
    )
