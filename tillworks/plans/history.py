"""Change history for merged feeds: SCD Type 2 row versions and revenue restatements."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import TOTAL_TYPE, parse_money, total
from tillworks.functions.times import utc_midnight, utc_month
from tillworks.operators.keys import all_not_null, union_all
from tillworks.operators.ordered import Lead, Lag, RowNumber, in_order
from tillworks.plans.feeds import KEY, get_latest_records, value_columns
from tillworks.storage.scratch import materialize


def build_row_history(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history containing every row version and its validity period.

    A record starts a new version when it differs from the previous one, so resent records are
    ignored but reverts are tracked. A stored row is version 1 with a null ``valid_from``. Stored
    rows whose keys are not in the feed, usually the vast majority, skip the sort.
    """
    value_cols = value_columns(feed_df)
    state = F.struct(*value_cols).alias("state")
    records_df = (
        feed_df.filter(all_not_null(KEY))
        .select(KEY, "seq", "fetched_at", *value_cols)
        .distinct()
    )
    feed_keys_df = materialize(feed_df.select(KEY).distinct())
    timeline_df = materialize(
        union_all([records_df, stored_df.join(feed_keys_df, KEY, "left_semi")])
    )

    with_previous_df = in_order(timeline_df, [KEY], ["seq"], before=Lag(state))
    changes_df = materialize(
        with_previous_df.filter(~state.eqNullSafe(F.col("before"))).drop("before")
    )
    versions_df = in_order(
        changes_df, [KEY], ["seq"], version=RowNumber(), valid_to=Lead("fetched_at")
    )
    unmatched_df = stored_df.join(feed_keys_df, KEY, "left_anti").withColumn(
        "version", F.lit(1)
    )
    return union_all([versions_df, unmatched_df]).select(
        KEY,
        F.col("version").cast("int"),
        *value_cols,
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def revenue_restatements(
    orders_df: DataFrame, feed_df: DataFrame, closed_before: date
) -> DataFrame:
    """Return store-months before ``closed_before`` whose order count or revenue the feed changes."""
    latest_df = materialize(get_latest_records(feed_df))
    replaced_keys_df = latest_df.select(KEY, F.lit(True).alias("replaced"))
    stored_df = orders_df.join(replaced_keys_df, KEY, "left").withColumns(
        {"before": F.lit(True), "after": F.col("replaced").isNull()}
    )
    incoming_df = latest_df.withColumns({"before": F.lit(False), "after": F.lit(True)})

    exists_before = F.col("before")
    exists_after = F.col("after")
    amount = F.col("amount")
    monthly_df = (
        union_all([stored_df, incoming_df])
        .filter(F.col("ordered_at") < utc_midnight(closed_before))
        .withColumn("amount", parse_money("order_total"))
        .groupBy("store_id", utc_month("ordered_at").alias("order_month"))
        .agg(
            F.count_if(exists_before).alias("orders_before"),
            F.count_if(exists_after).alias("orders_after"),
            total(F.when(exists_before, amount)).alias("revenue_before"),
            total(F.when(exists_after, amount)).alias("revenue_after"),
        )
    )
    revenue_change = (F.col("revenue_after") - F.col("revenue_before")).cast(TOTAL_TYPE)
    is_restated = (F.col("orders_before") != F.col("orders_after")) | (
        revenue_change != 0
    )
    return monthly_df.filter(is_restated).withColumn("revenue_change", revenue_change)
