"""Data quality checks for orders: duplicates, outliers and implausible timestamps or totals."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import MICROS_PER_SECOND, micros_between
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import all_not_null
from tillworks.operators.ordered import Lead, Lag, in_order
from tillworks.operators.quantiles import compute_exact_quantiles
from tillworks.reports.sales import with_order_amount
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize

RESUBMIT_SECONDS = 60
OUTLIER_IQR_MULTIPLIER = 3

_DUPLICATE_KEY = ["customer_id", "store_id", "amount"]
_TIME_SORT_COLUMNS = ["ordered_at", "order_id"]


def find_duplicate_orders(
    shop: Shop, within_seconds: int = RESUBMIT_SECONDS
) -> DataFrame:
    """Find orders with the same customer, store, amount and items as one placed shortly before.

    Each order is compared only with its predecessor, so 1,000 copies produce 999 rows rather than
    half a million pairs. Items are read only for orders with a candidate within ``within_seconds``.
    """
    max_gap_micros = within_seconds * MICROS_PER_SECOND
    candidates = materialize(_filter_duplicate_candidates(shop.orders, max_gap_micros))
    hashed_candidates = materialize(
        candidates.join(_basket_digests(shop.items, candidates), "order_id", "left")
    )
    lagged_df = in_order(
        hashed_candidates,
        [*_DUPLICATE_KEY, "basket"],
        _TIME_SORT_COLUMNS,
        previous_order_id=Lag("order_id"),
        previous_time=Lag("ordered_at"),
    )
    duplicates = lagged_df.filter(
        micros_between("previous_time", "ordered_at") <= max_gap_micros
    )
    return duplicates.select("order_id", "previous_order_id", *_DUPLICATE_KEY)


def find_value_outliers(
    orders: DataFrame, iqr_multiplier: int = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Find orders with amounts over ``iqr_multiplier`` IQRs outside their store's exact quartiles."""
    amounts = with_order_amount(orders).select(
        F.col("id").alias("order_id"), "store_id", "amount"
    )
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = materialize(
        compute_exact_quantiles(amounts, ["store_id"], "amount", probabilities)
    )
    amount = F.col("amount")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = F.when(amount < q1 - margin, "low").when(amount > q3 + margin, "high")
    joined_df = join_lookup(amounts, quartiles, ["store_id"], nulls_match=True)
    return joined_df.withColumn("side", side).filter(all_not_null("side"))


def find_implausible_orders(shop: Shop) -> DataFrame:
    """Return one row per order and violated ``rule``. Reports still include these orders.

    The rules are placeholder_time (the Unix epoch), before_opening, zero_total and
    negative_total.
    """
    is_placeholder = F.unix_micros("ordered_at") == 0
    rules = {
        "placeholder_time": is_placeholder,
        "before_opening": ~is_placeholder & (F.col("ordered_at") < F.col("opened_at")),
        "zero_total": F.col("amount") == 0,
        "negative_total": F.col("amount") < 0,
    }
    violated_rule = F.explode(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    store_openings = shop.stores.select(F.col("id").alias("store_id"), "opened_at")
    return (
        join_lookup(
            with_order_amount(shop.orders), store_openings, ["store_id"], "left"
        )
        .withColumnRenamed("id", "order_id")
        .select(
            "order_id", violated_rule.alias("rule"), "store_id", "ordered_at", "amount"
        )
        .filter(all_not_null("rule"))
    )


def _filter_duplicate_candidates(orders: DataFrame, max_gap_micros: int) -> DataFrame:
    """Keep orders within ``max_gap_micros`` of another with the same customer, store and amount."""
    valid_orders = with_order_amount(orders).filter(
        all_not_null(*_DUPLICATE_KEY, "ordered_at")
    )
    valid_orders = valid_orders.select(
        F.col("id").alias("order_id"), *_DUPLICATE_KEY, "ordered_at"
    )
    windowed_df = in_order(
        valid_orders,
        _DUPLICATE_KEY,
        _TIME_SORT_COLUMNS,
        before=Lag("ordered_at"),
        after=Lead("ordered_at"),
    )
    nearest_gap = F.least(
        micros_between("before", "ordered_at"), micros_between("ordered_at", "after")
    )
    return windowed_df.filter(nearest_gap <= max_gap_micros).select(
        *valid_orders.columns
    )


def _basket_digests(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute a 180-bit digest of each order's SKUs, including duplicates.

    The digest sums SHA-256 chunks, so it needs no sorting and has a fixed size for any basket.
    """
    digest = F.sha2(F.to_json(F.array("sku")), 256)
    chunks = (
        F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(19,0)")
        for start in (1, 16, 31)
    )
    matched_items = join_lookup(
        items, orders.select("order_id"), ["order_id"], "left_semi"
    )
    return matched_items.groupBy("order_id").agg(
        F.array(*map(F.sum, chunks)).alias("basket")
    )
