"""Tests that memory-intensive stages scale by adding partitions, keeping task size bounded."""

import re
from datetime import date
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import at, make_df, to_sorted_tuples
from tillworks.models.recommendations import recommend
from tillworks.models.restocking import build_restock_plan
from tillworks.operators.itemsets import find_frequent_itemsets
from tillworks.operators.ordered import RowNumber, in_order
from tillworks.operators.overlap import Memberships
from tillworks.operators.tasks import TASK_ROWS_SETTING
from tillworks.reports import baskets
from tillworks.reports.sales import sales_cube
from tillworks.sources.inputs import Shop
from tillworks.storage import scratch

TASK_ROWS = 300


@pytest.fixture
def tasks(spark):
    """The task count that the items table is sized for, chosen to exceed the core count."""
    return spark.sparkContext.defaultParallelism + 4


@pytest.fixture
def shop(spark, configure, tasks):
    """A shop with one store, seven products, three items per order and two orders per customer."""
    configure({"spark.tillworks.sliceRows": 20})
    row_id = F.col("id")
    order_id = F.floor(F.col("id") / 3)
    items = spark.range(tasks * TASK_ROWS).select(
        F.hex(row_id), F.hex(order_id), F.hex(row_id % 7)
    )
    constant_cols = map(F.lit, ["s", at("2024-01-03T12:00"), "$9.00"])
    orders = spark.range(tasks * TASK_ROWS // 3)
    orders = orders.select(F.hex(row_id), F.hex(F.floor(row_id / 2)), *constant_cols)
    tables = {
        "items": items.toDF("id", "order_id", "sku"),
        "orders": orders.toDF(
            "id", "customer_id", "store_id", "ordered_at", "order_total"
        ),
        "stores": make_df(spark, "shop_stores", [("s", "Store", None, None)]),
        "supplies": make_df(
            spark, "shop_supplies", [("cup", "Cup", "1", "$0.10", False)]
        ),
    }
    return Shop(tables.get)


@pytest.fixture
def shuffles_of(configure, monkeypatch):
    """Run a job with small tasks, assert unchanged output, and return partition counts by key."""

    def run(job):
        expected = to_sorted_tuples(job())
        captured_dfs = []
        original_write = scratch._write

        def spy_write(df, *args):
            captured_dfs.append(df)
            return original_write(df, *args)

        configure({TASK_ROWS_SETTING: TASK_ROWS})
        monkeypatch.setattr(scratch, "_write", spy_write)
        captured_dfs.append(job())
        assert to_sorted_tuples(captured_dfs[-1]) == expected != []
        plans = "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )
        repartitions = re.findall(
            r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plans
        )
        return {re.sub(r"#\d+L?", "", key): int(count) for key, count in repartitions}

    return run


def test_sales_cube_partitions_scale_with_subtotal_expansion(shop, shuffles_of, tasks):
    shuffles = shuffles_of(lambda: sales_cube(shop))
    assert shuffles == {"order_id": tasks, "customer_id, category": 4 * tasks}


def test_recommendation_partitions_scale_with_customers_and_candidates(
    shop, shuffles_of, tasks
):
    shuffles = shuffles_of(lambda: recommend(shop, date(2024, 2, 1)))
    assert shuffles["favourite, sku"] == 3 * tasks
    assert shuffles["customer_id, sku"] > 3 * tasks


@pytest.mark.parametrize(
    ("group", "key"), [("order_id", "order_id"), ("sku", "sku, _slice")]
)
def test_window_partitions_scale_with_row_count(
    shop, shuffles_of, configure, tasks, group, key
):
    configure({"spark.tillworks.sliceRows": 100})
    shuffles = shuffles_of(
        lambda: in_order(shop.items, [group], ["id"], nth=RowNumber())
    )
    assert shuffles[key] == pytest.approx(tasks, rel=0.2)


def test_basket_building_bounds_rows_per_task(shop, configure):
    configure({TASK_ROWS_SETTING: TASK_ROWS})
    files = Memberships.of(shop.items, "order_id", "sku").rows.inputFiles()
    assert max(pq.read_table(path).num_rows for path in files) < 2 * TASK_ROWS


def test_basket_pair_partitions_scale_with_pair_count(shop, shuffles_of, tasks):
    assert shuffles_of(lambda: baskets.basket_pairs(shop.items))["group"] == 2 * tasks


def test_frequent_itemsets_bound_task_size_when_collecting_groups(
    shop, shuffles_of, tasks
):
    memberships = Memberships.of(shop.items, "order_id", "sku")
    assert shuffles_of(
        lambda: find_frequent_itemsets(memberships, 5, Fraction(1, 4))
    ) == {"group": tasks}


def test_product_groups_bound_task_size_when_ranking_and_pairing_baskets(
    shop, shuffles_of, configure, tasks
):
    configure({"spark.tillworks.sliceRows": 100})
    shuffles = shuffles_of(lambda: baskets.product_groups(shop.items))
    assert shuffles["member, _slice"] == pytest.approx(tasks, rel=0.2)
    assert shuffles["group"] == 2 * tasks


def test_product_group_candidate_partitions_scale_with_probe_count(
    shop, shuffles_of, tasks
):
    shuffles = shuffles_of(lambda: baskets.product_groups(shop.items))
    # Each product probes 10% of its baskets for each of its four candidate matches.
    assert shuffles["group, other"] == pytest.approx(1.4 * tasks, abs=1)
    assert shuffles["member, tile"] == shuffles["group, other"]


def test_restock_plan_partitions_scale_with_order_line_count(shop, shuffles_of, tasks):
    shuffles = shuffles_of(lambda: build_restock_plan(shop, date(2024, 1, 8)))
    assert shuffles == dict.fromkeys(
        ["order_id", "store_id, sku, week", "store_id, sku"], tasks
    )
