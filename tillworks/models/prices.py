"""Estimate unit prices from order totals, since line items have no price."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import utc_midnight
from tillworks.operators.joins import join_lookup
from tillworks.operators.skew import SkewSplit
from tillworks.reports.sales import order_lines
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import IterationCheckpoints, materialize

# Orders with a log residual above this (an error of about a third) are increasingly down-weighted.
OUTLIER_SCALE = 0.3


def learn_prices(shop: Shop, cutoff: date, iterations: int = 3) -> DataFrame:
    """Estimate a positive ``price`` per SKU so that each order's items sum to roughly its total.

    Each price is initialized to the median per-unit total of the SKU's orders. Each iteration
    rescales it by the ratio of actual to predicted totals, weighting orders by the SKU's share of
    their value and down-weighting outliers such as mistyped totals. Prices stay in a DataFrame
    throughout, so there is no limit on catalog size.
    """
    is_valid = F.col("all_named") & (F.col("amount") > 0)
    training = order_lines(shop).filter(
        is_valid & (F.col("ordered_at") < utc_midnight(cutoff))
    )
    total = F.col("amount").cast("double").alias("total")
    lines = materialize(
        training.select("order_id", "sku", "units", "order_units", total)
    )
    order_split = SkewSplit.of(lines, ["order_id"])

    train_units = F.sum("units").alias("train_units")
    initial_price = F.percentile_approx(F.col("total") / F.col("order_units"), 0.5, 200)
    prices = lines.groupBy("sku").agg(train_units, initial_price.alias("price"))

    line_value = F.col("units") * F.col("price")
    log_residual = F.log(F.col("total") / F.col("predicted"))
    weight = (line_value / F.col("predicted")) ** 2 / (
        1 + (log_residual / OUTLIER_SCALE) ** 2
    )
    correction = F.exp(F.sum(weight * log_residual) / F.sum(weight))
    checkpoints = IterationCheckpoints()
    for _ in range(iterations):
        priced_lines = join_lookup(lines, checkpoints.write(prices), ["sku"])
        by_sku = order_split.with_totals(
            priced_lines, predicted=F.sum(line_value)
        ).groupBy("sku")
        prices = by_sku.agg(train_units, (F.first("price") * correction).alias("price"))
    return prices
