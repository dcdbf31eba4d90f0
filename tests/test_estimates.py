"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.tables import make_shop, to_sorted_tuples
from tillworks.functions.duckdb_sql import SALES_CTES
from tillworks.operators.keys import union_all
from tillworks.reports import estimates, queries


@pytest.fixture(params=["awkward_dir", "empty_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, f"WITH {SALES_CTES} {query}").to_pylist()
    ]


def assert_close_counts(pairs):
    """Assert that (estimate, exact count) pairs are within tolerance.

    Every error must be within max(15%, 5), and at least 95% within max(5%, 2).
    Zero counts must be estimated exactly.
    """
    errors = [(abs(estimate - count), count) for estimate, count in pairs]
    assert all(
        error <= (max(0.15 * count, 5) if count else 0) for error, count in errors
    )
    assert sum(error > max(0.05 * count, 2) for error, count in errors) <= 0.05 * len(
        pairs
    )


def test_sku_reach(spark, data_dir):
    exact = run_exact_query(
        data_dir,
        """SELECT sku, count(*), count(DISTINCT customer_id), count(DISTINCT store_id)
           FROM sales GROUP BY sku ORDER BY sku NULLS FIRST""",
    )
    estimated = to_sorted_tuples(queries.approx_sku_reach(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for column in (2, 3):
        assert_close_counts(
            [(estimate[column], row[column]) for estimate, row in zip(estimated, exact)]
        )


def test_order_quantiles(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        """SELECT if(grouping(store_id) = 1, 'all', 'store'), store_id, list(amount ORDER BY amount)
           FROM priced WHERE amount IS NOT NULL GROUP BY ROLLUP (store_id) HAVING count(*) > 0
           ORDER BY 1, 2 NULLS FIRST""",
    )
    estimated = to_sorted_tuples(queries.approx_order_quantiles(spark, data_dir))
    for row, (scope, store, amounts) in zip(estimated, groups, strict=True):
        count = len(amounts)
        assert row[:3] == (scope, store, count)
        for quantile, amount in zip(estimates.QUANTILES.values(), row[3:]):
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_best_sellers(estimated, counts):
    exact_total = counts.total()
    assert {row[0] for row in estimated} >= {
        s for s in counts if counts[s] >= 0.005 * exact_total
    }
    for sku, units, total_units in estimated:
        assert total_units == exact_total
        assert counts[sku] >= 0.004 * exact_total
        assert abs(units - counts[sku]) <= 0.001 * exact_total


def test_best_sellers(spark, data_dir):
    counts = Counter(
        sku
        for (sku,) in run_exact_query(
            data_dir, "SELECT sku FROM shop_items WHERE sku NOTNULL"
        )
    )
    assert_best_sellers(
        to_sorted_tuples(queries.approx_best_sellers(spark, data_dir)), counts
    )


def test_retains_early_best_sellers_with_high_cardinality_and_empty_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    row_id = F.col("id")
    popular_sku = F.when(row_id < 10_000, row_id % 5).when(
        row_id < 17_950, 5 + row_id % 5
    )
    sku = popular_sku.otherwise(row_id)
    items_df = spark.range(400_000, numPartitions=2).select(
        sku.cast("string").alias("sku")
    )
    estimated = to_sorted_tuples(estimates.estimate_best_sellers(items_df))
    assert len(estimated) == 5
    assert_best_sellers(estimated, Counter(items_df.toArrow()["sku"].to_pylist()))


def assert_overlaps(estimated, customers):
    assert [row[:2] for row in estimated] == list(combinations(sorted(customers), 2))
    for a, b, approx_union, approx_intersection in estimated:
        exact_union = len(customers[a] | customers[b])
        assert abs(approx_union - exact_union) <= max(0.06 * exact_union, 3)
        assert abs(approx_intersection - len(customers[a] & customers[b])) <= max(
            0.06 * exact_union, 3
        )
        assert 0 <= approx_intersection <= approx_union


def test_store_overlap(spark, data_dir):
    stores = run_exact_query(
        data_dir,
        """SELECT store_id, list(customer_id) FROM shop_orders
           WHERE customer_id NOTNULL AND store_id IN (SELECT id FROM shop_stores)
           GROUP BY store_id""",
    )
    estimated = to_sorted_tuples(queries.approx_store_overlap(spark, data_dir))
    assert_overlaps(estimated, {store: set(customers) for store, customers in stores})


def test_store_overlap_when_customers_exceed_sketch_capacity(spark):
    id_ranges = {"a": (0, 200_000), "b": (150_000, 400_000), "c": (0, 50)}
    orders_df = union_all(
        spark.range(*bounds).select(
            F.lit(store).alias("store_id"), F.hex("id").alias("customer_id")
        )
        for store, bounds in id_ranges.items()
    )
    shop = make_shop(spark, stores=[(store, None, None, None) for store in id_ranges])
    overlap_df = estimates.estimate_store_overlap(shop.with_tables(orders=orders_df))
    assert_overlaps(
        to_sorted_tuples(overlap_df),
        {store: set(range(*bounds)) for store, bounds in id_ranges.items()},
    )
