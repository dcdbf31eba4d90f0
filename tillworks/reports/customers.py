"""Customer purchasing behavior reports.

Orders are always aggregated per customer before joining to the customers table, so a hot key,
such as the shared account for walk-in guests, does not skew the join.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null, percent, safe_divide, total
from tillworks.functions.times import micros_between, period_index, utc_date, utc_month
from tillworks.operators.keys import all_not_null
from tillworks.operators.quantiles import compute_exact_quantiles
from tillworks.reports.sales import with_order_amount, get_sales
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize

RFM_SCORES = 5
VISIT_GAP = timedelta(minutes=30)


def customer_patterns(shop: Shop) -> DataFrame:
    """Return each customer's order count, spend, first and last order time and mean gap in days."""
    first_at = F.min("ordered_at")
    last_at = F.max("ordered_at")
    span_days = F.datediff(utc_date(last_at), utc_date(first_at))
    gap_count = F.count("ordered_at") - 1
    by_customer = with_order_amount(shop.orders).groupBy("customer_id")
    order_stats = by_customer.agg(
        F.count("*").alias("order_count"),
        total("amount").alias("spend"),
        safe_divide(F.sum("amount"), F.count("amount")).alias("avg_order"),
        first_at.alias("first_order_at"),
        last_at.alias("last_order_at"),
        safe_divide(span_days, gap_count).alias("mean_gap_days"),
    )
    customers = _customer_ids(shop).join(order_stats, "customer_id", "left")
    return customers.withColumns(
        {"order_count": zero_if_null("order_count"), "spend": zero_if_null("spend")}
    )


def customer_segments(shop: Shop) -> DataFrame:
    """Segment customers as inactive, or by spend and order count versus active-customer means."""
    customers = materialize(
        customer_patterns(shop).select("customer_id", "order_count", "spend")
    )
    is_active = F.col("order_count") > 0
    totals = F.struct(
        F.count_if(is_active).alias("active"),
        F.sum("order_count").alias("order_count"),
        F.sum("spend").alias("spend"),
    )

    def label_by_mean(column: str, high_label: str, low_label: str) -> Column:
        # Multiply rather than divide so that a value equal to the mean always gets the high label.
        scaled = F.col(column) * F.col("sums.active").cast("decimal(17,0)")
        return F.when(scaled >= F.col("sums")[column], high_label).otherwise(low_label)

    segment = F.concat_ws(
        "_",
        label_by_mean("spend", "high", "low"),
        label_by_mean("order_count", "frequent", "occasional"),
    )
    return customers.withColumn("sums", customers.agg(totals).scalar()).select(
        *customers.columns,
        F.when(is_active, segment).otherwise("inactive").alias("segment"),
    )


def customer_rfm(shop: Shop) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for customers with orders.

    A score is one plus the number of exact quintile boundaries that the customer's value exceeds.
    This avoids a global sort of customers and gives tied values the same score.
    """
    dated_orders = with_order_amount(shop.orders).filter(all_not_null("ordered_at"))
    order_stats = dated_orders.groupBy("customer_id").agg(
        F.unix_date(utc_date(F.max("ordered_at"))).alias("last_day"),
        F.count("*").alias("order_count"),
        total("amount").alias("spend"),
    )
    customers = materialize(
        order_stats.join(_customer_ids(shop), "customer_id", "left_semi")
    )

    score_measures = {
        "r_score": "last_day",
        "f_score": "order_count",
        "m_score": "spend",
    }
    probabilities = {f"q{i}": Fraction(i, RFM_SCORES) for i in range(1, RFM_SCORES + 1)}
    unpivoted = customers.unpivot([], list(score_measures.values()), "measure", "value")
    quintiles = compute_exact_quantiles(unpivoted, ["measure"], "value", probabilities)
    quintile_map = F.map_from_entries(
        F.collect_list(F.struct("measure", F.array(*probabilities)))
    )

    def compute_score(measure: str) -> Column:
        exceeded = F.filter(
            F.col("quintiles")[measure], lambda boundary: boundary < F.col(measure)
        )
        return F.size(exceeded) + 1

    latest_day = F.array_max(F.col("quintiles")["last_day"]).cast("int")
    return customers.withColumn(
        "quintiles", quintiles.agg(quintile_map).scalar()
    ).select(
        "customer_id",
        (latest_day - F.col("last_day")).alias("recency_days"),
        "order_count",
        "spend",
        *(
            compute_score(measure).alias(name)
            for name, measure in score_measures.items()
        ),
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-order month."""
    monthly_spend = (
        with_order_amount(shop.orders)
        .filter(all_not_null("ordered_at"))
        .groupBy("customer_id", utc_month("ordered_at").alias("month"))
        .agg(total("amount").alias("spend"))
        .join(_customer_ids(shop), "customer_id", "left_semi")
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    return (
        monthly_spend.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", month_offset)
        .agg(F.count("*").alias("active_customers"), total("spend").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            percent(F.col("active_customers"), F.col("cohort_size")).alias(
                "retention_pct"
            ),
            "revenue",
        )
    )


def sku_repurchase(shop: Shop) -> DataFrame:
    """Return each SKU's buyers, repeat buyers (on a later day) and median repurchase gap."""
    # The date range bounds both the days collected per buyer and the median's distinct gap values.
    buyers = (
        get_sales(shop)
        .filter(all_not_null("sku", "customer_id", "ordered_at"))
        .groupBy("sku", "customer_id")
        .agg(
            F.sort_array(F.collect_set(F.unix_date(utc_date("ordered_at")))).alias(
                "days"
            )
        )
    )
    purchases = buyers.select("sku", "days", F.posexplode("days").alias("nth", "day"))
    gap_days = F.col("day") - F.get("days", F.col("nth") - 1)
    return (
        purchases.select("sku", "nth", gap_days.alias("gap"))
        .groupBy("sku")
        .agg(
            F.count_if(F.col("nth") == 0).alias("buyers"),
            F.count_if(F.col("nth") == 1).alias("repeat_buyers"),
            F.median("gap").alias("median_gap_days"),
        )
    )


def sessionize_orders(order_totals: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each customer's orders into visits, split on inactivity longer than ``gap``.

    ``order_totals`` holds the ``orders`` count and ``spend`` per customer and ``ordered_at``.
    Orders in the same ``gap``-sized time bucket always share a visit, so they are pre-aggregated.
    Each window partition then has at most one row per bucket, even for high-volume customers.
    """
    gap_micros = gap // timedelta(microseconds=1)
    time_buckets = order_totals.groupBy(
        "customer_id", period_index("ordered_at", gap_micros).alias("period")
    ).agg(
        F.min("ordered_at").alias("first"),
        F.max("ordered_at").alias("last"),
        F.sum("orders").alias("orders"),
        F.sum("spend").alias("spend"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    is_new_visit = (
        micros_between(F.lag("last").over(customer_window), "first") > gap_micros
    )
    return (
        time_buckets.withColumn("after_pause", is_new_visit)
        .withColumn("visit", F.count_if("after_pause").over(customer_window))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("orders").alias("order_count"),
            total("spend").alias("spend"),
        )
        .drop("visit")
    )


def _customer_ids(shop: Shop) -> DataFrame:
    return shop.customers.select(F.col("id").alias("customer_id"))
