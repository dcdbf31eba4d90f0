"""Check the query plans jobs would use on a cluster, assuming every growing table is large."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, run_sql
from tillworks.functions.duckdb_sql import SALES_CTES
from tillworks.operators import overlap
from tillworks.operators.graph import page_rank
from tillworks.operators.joins import join_lookup
from tillworks.operators.keys import latest_per_key
from tillworks.operators.ordered import RowNumber, in_order
from tillworks.operators.overlap import (
    Memberships,
    build_small_group_edges,
    find_overlapping_pairs,
    partner_counts,
)
from tillworks.operators.skew import SLICE_ROWS_SETTING, SkewSplit
from tillworks.plans import queries as plans
from tillworks.quality import queries as quality
from tillworks.reports import baskets, breakdowns
from tillworks.reports import queries as reports
from tillworks.reports.sales import (
    join_sales,
    order_lines,
    sku_sales,
    with_materialized_sales,
)
from tillworks.sources import queries as sources
from tillworks.sources.inputs import Shop
from tillworks.storage import scratch
from tillworks.storage.files import Location

NUM_ROWS = 120_000


@pytest.fixture
def cluster(configure):
    """Simulate a cluster by disabling auto-broadcast and lowering the skew threshold to 16 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            SLICE_ROWS_SETTING: 4_000,
        }
    )


@pytest.fixture
def skewed_items(spark):
    """Return items where a third of the rows belong to a single order."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        F.md5(F.hex(row_id)).alias("id"),
        F.when(row_id % 3 == 0, 0).otherwise(row_id).alias("order_id"),
        F.lit("TEA").alias("sku"),
    )


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def assert_no_skew(df):
    """Assert that there are NUM_ROWS rows and each partition holds less than 10% of them."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == NUM_ROWS
    assert partition_ids.value_counts().max() < NUM_ROWS / 10


@pytest.mark.usefixtures("cluster")
def test_sales_join_splits_skewed_order(spark, skewed_items):
    placeholders = dict.fromkeys(
        ["customer_id", "store_id", "ordered_at", "order_total"], F.lit("")
    )
    assert_no_skew(
        join_sales(skewed_items, spark.range(NUM_ROWS).withColumns(placeholders))
    )


@pytest.mark.usefixtures("cluster")
def test_order_lines_split_skewed_order(spark, skewed_items):
    placeholders = dict.fromkeys(
        ["customer_id", "store_id", "ordered_at", "order_total"], F.lit("")
    )
    tables = {
        "orders": spark.range(NUM_ROWS).withColumns(placeholders),
        "items": skewed_items.withColumn("sku", F.col("id")),
    }
    assert_no_skew(order_lines(Shop(tables.get)))


@pytest.mark.usefixtures("cluster")
def test_join_to_own_aggregate_splits_hot_key(skewed_items):
    sizes = skewed_items.groupBy("order_id").count()
    assert_no_skew(join_lookup(skewed_items, sizes, ["order_id"]))


@pytest.mark.usefixtures("cluster")
def test_window_splits_hot_key(skewed_items):
    assert_no_skew(in_order(skewed_items, ["order_id"], ["id"], nth=RowNumber()))


@pytest.mark.usefixtures("cluster")
def test_group_totals_split_hot_key(skewed_items):
    split = SkewSplit.of(skewed_items, ["order_id"])
    assert_no_skew(split.with_totals(skewed_items, size=F.count("*")))
    assert_no_skew(split.tally(skewed_items, size=F.count("*")))


@pytest.mark.usefixtures("cluster")
def test_order_lines_reuse_join_partitioning(plan_of):
    plan = plan_of(
        lambda spark, data_dir: order_lines(Shop.from_folder(spark, data_dir))
    )
    assert plan.count("hashpartitioning") == 2


def test_latest_per_key_deduplicates_before_shuffle(skewed_items, capsys):
    latest_per_key(skewed_items, ["order_id"], ["id"]).explain()
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", capsys.readouterr().out
    )


def test_large_basket_avoids_pair_explosion(spark):
    # Enumerating all pairs in this basket would produce over a billion rows.
    large_basket = spark.range(50_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("sku")
    )
    small_baskets = spark.range(4).select(F.floor(F.col("id") / 2), F.col("id") % 2)
    memberships = Memberships.of(large_basket.union(small_baskets), "basket", "sku")
    pairs = find_overlapping_pairs(memberships, min_shared=3)
    assert pairs.select("a", "b", "shared").collect() == [(0, 1, 3)]
    partners = partner_counts(memberships, build_small_group_edges(memberships))
    assert partners.groupBy("partners").count().collect() == [(49_999, 50_000)]


@pytest.mark.usefixtures("cluster")
def test_basket_ranking_avoids_join_on_skewed_products(spark, monkeypatch):
    ranking_plans, original_write = [], scratch._write

    def capture_plan(df, *args):
        if "aside" in df.columns:
            ranking_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write", capture_plan)
    items = (
        spark.range(8)
        .select(F.floor(F.col("id") / 2), F.col("id") % 2)
        .toDF("order_id", "sku")
    )
    assert sorted(baskets.product_groups(items).collect()) == [(0, 0, 2), (1, 0, 2)]
    (ranking_plan,) = ranking_plans
    assert "Join" not in ranking_plan


@pytest.mark.usefixtures("cluster")
def test_best_seller_prefix_probes_are_spread_across_partitions(spark):
    best_seller = {"member": F.lit(0), "size": F.lit(NUM_ROWS), "aside": F.lit(True)}
    flagged = spark.range(NUM_ROWS // 10).toDF("group").withColumns(best_seller)
    sizes = {"a": F.lit(0), "size_a": F.lit(NUM_ROWS), "size_b": F.lit(NUM_ROWS // 2)}
    candidates = (
        spark.range(1, 11).select(F.col("id").cast("int").alias("b")).withColumns(sizes)
    )
    assert_no_skew(
        overlap._build_prefix_probes(
            candidates, flagged, lambda size: size / 10, 100, NUM_ROWS
        )
    )


def test_centrality_handles_large_overlapping_baskets_and_keeps_one_scratch_table(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda _: Location(spark, str(tmp_path))
    )
    order_id = F.floor(F.col("id") / 20_000)
    items = (
        spark.range(60_000)
        .select(order_id, F.col("id") - 12_000 * order_id)
        .toDF("order_id", "sku")
    )
    centrality = baskets.product_centrality(items)
    assert len(list(tmp_path.iterdir())) == 1
    degree_counts = dict(centrality.groupBy("partners").count().collect())
    assert degree_counts == {19_999: 16_000, 27_999: 16_000, 35_999: 4_000}
    assert centrality.agg(F.sum("score")).first()[0] == pytest.approx(1)


@pytest.mark.usefixtures("cluster")
def test_page_rank_iteration_shuffles_scores_but_not_edges(spark, monkeypatch):
    star = spark.range(12).select(
        F.floor(F.col("id") / 2), F.col("id") % 2 * F.col("id")
    )
    memberships = Memberships.of(star.toDF("basket", "sku"), "basket", "sku")
    edges = scratch.materialize(build_small_group_edges(memberships))
    iteration_plans = []
    original_write = scratch._write

    def capture_plan(df, *args):
        if "next" in df.columns:
            iteration_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write", capture_plan)
    scores = page_rank(memberships, edges, damping=0.5, tolerance=0.1)
    assert scores.agg(F.sum("score")).first()[0] == pytest.approx(1)
    # One shuffle joins the scores to the edges, and the other aggregates their contributions.
    assert {plan.count("ENSURE_REQUIREMENTS") for plan in iteration_plans} == {2}


def test_similar_products_prunes_most_candidate_pairs(
    spark, large_sample_dir, monkeypatch
):
    pair_counts = []
    generate_pairs = overlap._narrow_meetings

    def record_pair_count(*args):
        pair_counts.append(generate_pairs(*args).count())
        return generate_pairs(*args)

    monkeypatch.setattr(overlap, "_narrow_meetings", record_pair_count)
    reports.similar_products(spark, large_sample_dir)
    sku_counts_sql = (
        "SELECT count(DISTINCT sku) AS width FROM sales GROUP BY customer_id"
    )
    total_pairs_sql = f"WITH {SALES_CTES} SELECT sum(width * width) FROM ({sku_counts_sql}) WHERE width <= 100"
    assert (
        0
        < sum(pair_counts)
        < run_sql(large_sample_dir, total_pairs_sql)[0][0].as_py() / 10
    )


@pytest.mark.usefixtures("cluster")
@pytest.mark.parametrize(
    "query",
    [
        breakdowns.sku_reach,
        breakdowns.supply_usage,
        reports.top_products,
        reports.supply_performance,
        reports.supply_utilization,
        reports.customer_segments,
        reports.store_monthly_profit,
        reports.store_peak_hours,
        reports.sales_cube,
        reports.approx_store_overlap,
        quality.referential_integrity,
        sources.json_to_table,
        sources.paged_scan_range,
    ],
)
def test_plans_have_no_python_udfs_cross_joins_or_forced_broadcasts(plan_of, query):
    assert not re.search("Python|InArrow|InPandas|Cartesian|Broadcast", plan_of(query))


def test_top_n_reports_avoid_global_sort_and_prune_columns(plan_of):
    supply_plan = plan_of(reports.supply_performance)
    assert "TakeOrderedAndProject" in supply_plan
    assert "rangepartitioning" not in supply_plan
    assert "order_total" not in supply_plan + plan_of(breakdowns.supply_usage)
    assert re.findall("ReadSchema: (.*)", plan_of(reports.sku_counts)) == [
        "struct<sku:string>"
    ]


def test_page_filter_is_pushed_down_and_json_is_parsed_once(plan_of):
    plan = plan_of(sources.json_to_table)
    assert re.search(r"PushedFilters: .*EqualTo\(endpoint,orders\)", plan)
    assert plan.count("from_json(ArrayType") == plan.count("from_json(MapType") == 1


def test_null_filters_are_pushed_down_on_both_join_sides(plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: (.*)", plan_of(reports.sku_repurchase))
    )
    assert all(
        f"IsNotNull({name})" in pushed_filters
        for name in ("sku", "customer_id", "ordered_at")
    )


def test_materialized_sales_give_same_totals_without_join(spark, awkward_dir, capsys):
    shop = Shop.from_folder(spark, awkward_dir)
    totals = sku_sales(with_materialized_sales(shop))
    totals.explain()
    assert "Join" not in capsys.readouterr().out
    assert_tables_equal(totals.toArrow(), sku_sales(shop).toArrow())
