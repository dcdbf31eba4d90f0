"""Models beat simple baselines on held-out data, avoid data leakage, and handle edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal, run_sql
from tests.tables import at, make_df, make_shop, to_sorted_tuples
from tillworks.functions.duckdb_sql import SALES_CTES
from tillworks.functions.times import utc_midnight
from tillworks.models import (
    customers,
    demand,
    prices,
    queries,
    recommendations,
    restocking,
)
from tillworks.operators.overlap import NARROW_WIDTH_SETTING
from tillworks.reports import queries as report_queries
from tillworks.sources.inputs import Shop

CUTOFF = queries.HELD_OUT_QUARTER


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, query) -> pd.DataFrame:
    return run_sql(data_dir, f"WITH {SALES_CTES} {query}").to_pandas()


def result(query, spark, data_dir) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    actual = (
        result(queries.customer_clusters, spark, data_dir)
        .set_index("customer_id")
        .sort_index()
    )
    features = table(
        data_dir,
        """SELECT customer_id, ln(count(*)) AS log_orders, ln(avg(amount)) AS log_value,
                  ln(1 + (DATE '2025-01-01' - max(order_date))) AS log_recency
           FROM priced WHERE customer_id NOTNULL AND amount > 0 AND order_date < '2025-01-01'
           GROUP BY ALL ORDER BY ALL""",
    ).set_index("customer_id")
    pd.testing.assert_frame_equal(actual.drop(columns="cluster"), features)

    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(actual.cluster).mean()
    distances = ((points.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), actual.cluster]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    assert assigned_distances.sum() <= 0.5 * (points.values**2).sum()


def test_repeat_purchase_probabilities_rank_well_and_are_calibrated(spark, data_dir):
    actual = result(queries.customer_return_model, spark, data_dir).sort_values(
        "customer_id"
    )
    expected = table(
        data_dir,
        f"""SELECT customer_id, count(*) FILTER (order_date < '{CUTOFF}') AS past_orders,
                   bool_or(order_date >= '{CUTOFF}' AND order_date < '2024-12-30') AS returned
            FROM priced WHERE customer_id NOTNULL
            GROUP BY ALL HAVING past_orders > 0 ORDER BY ALL""",
    )
    assert actual[expected.columns].values.tolist() == expected.values.tolist()
    recency_auc = compute_roc_auc(actual.last_order_at, actual.returned)
    assert compute_roc_auc(actual.probability, actual.returned) >= recency_auc - 0.02
    assert (
        (actual.probability - actual.returned) ** 2
    ).mean() <= 0.8 * actual.returned.var(ddof=0)


def test_repeat_purchase_model_falls_back_to_recency_without_training_data(spark):
    last_orders = {"recent": at("2024-09-21"), "away": at("2024-07-03")}
    shop = make_shop(
        spark, orders=[(key, key, "S", time, "$5") for key, time in last_orders.items()]
    )
    predictions = customers.predict_repeat_purchases(shop.orders, CUTOFF)
    assert to_sorted_tuples(predictions, "customer_id", "probability") == [
        ("away", 0.5),
        ("recent", 0.9),
    ]


def test_price_model_halves_flat_price_baseline_error(spark, data_dir):
    estimates = result(queries.sku_price_model, spark, data_dir).set_index("sku")
    sales = table(
        data_dir,
        f"""SELECT order_id, sku, amount::DOUBLE AS total, order_date < '{CUTOFF}' AS trained
            FROM sales WHERE amount > 0 AND ordered_at NOTNULL
            QUALIFY bool_and(sku NOTNULL) OVER (PARTITION BY order_id)""",
    )
    assert (
        estimates.train_units.to_dict()
        == sales[sales.trained].sku.value_counts().to_dict()
    )
    assert (estimates.price > 0).all()

    orders = sales.assign(price=sales.sku.map(estimates.price)).groupby(
        ["trained", "order_id"]
    )
    orders = orders.agg(
        total=("total", "first"),
        size=("sku", "size"),
        known=("price", "count"),
        guess=("price", "sum"),
    )
    training = orders.loc[True]
    held_out = orders.loc[False].query("size == known")
    baseline = held_out["size"] * (training.total / training["size"]).median()
    baseline_error = (baseline / held_out.total - 1).abs().median()
    assert (held_out.guess / held_out.total - 1).abs().median() <= baseline_error / 2


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecast = result(queries.demand_forecast, spark, data_dir)
    sales = table(data_dir, "SELECT sku, order_date FROM sales").dropna()
    units = sales.value_counts().to_dict()
    start = queries.HELD_OUT_WEEKS
    assert sorted(forecast.drop(columns="forecast_units").values.tolist()) == [
        [
            sku,
            day,
            units.get((sku, day), 0),
            units.get((sku, start + timedelta(offset % 7 - 7)), 0),
        ]
        for sku in sorted(set(sales.sku[sales.order_date < start]))
        for offset, day in enumerate(start + timedelta(days) for days in range(28))
    ]

    def squared_error(predicted):
        return ((predicted - forecast.actual_units) ** 2).sum()

    assert squared_error(forecast.forecast_units) <= 0.9 * squared_error(
        forecast.baseline_units
    )
    assert squared_error(forecast.forecast_units) < squared_error(0)


def test_forecast_is_robust_to_bulk_order_outlier(spark):
    days = [at("2024-01-01T12:00") + timedelta(offset) for offset in range(70)]
    sizes = {f"day {i}": (day, 10) for i, day in enumerate(days)}
    sizes["bulk"] = (days[-3], 5_000)
    shop = make_shop(
        spark,
        orders=[(key, "C", "S", day, "$1") for key, (day, _) in sizes.items()],
        items=[
            (f"{key}/{n}", key, "PIE")
            for key, (_, size) in sizes.items()
            for n in range(size)
        ],
    )
    forecast = to_sorted_tuples(
        demand.forecast_demand(shop, date(2024, 3, 11), days=7), "forecast_units"
    )
    assert [units for (units,) in forecast] == pytest.approx([10] * 7, rel=0.2)


def read_purchases(data_dir, comparison_op):
    purchases = table(
        data_dir,
        f"SELECT customer_id, sku FROM sales WHERE order_date {comparison_op} '{CUTOFF}'",
    )
    return purchases.dropna().drop_duplicates()


def assert_complete_recommendations(recommended, history):
    """Assert each customer gets five distinct, ranked, unpurchased products, or all that remain."""
    catalog = set(history.sku)
    purchases = history.groupby("customer_id").sku.agg(set)
    purchases = purchases[purchases.map(len) < len(catalog)]
    by_customer = recommended.sort_values("rank").groupby("customer_id").agg(list)
    assert list(by_customer.index) == list(purchases.index)
    for ranks, skus, purchased in zip(by_customer["rank"], by_customer.sku, purchases):
        assert ranks == list(range(1, min(5, len(catalog) - len(purchased)) + 1))
        assert len(set(skus) & catalog - purchased) == len(skus)


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    recommended = result(queries.product_recommendations, spark, data_dir)
    history = read_purchases(data_dir, "<")
    held_out = read_purchases(data_dir, ">=")
    assert_complete_recommendations(recommended, history)

    buyer_counts = history.sku.value_counts()
    popular = sorted(buyer_counts.index, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = [
        (customer, sku)
        for customer, purchased in history.groupby("customer_id").sku.agg(set).items()
        for sku in [
            sku for sku in popular[: len(purchased) + 5] if sku not in purchased
        ][:5]
    ]
    baseline_hits = (
        pd.DataFrame(baseline, columns=held_out.columns)
        .merge(held_out)
        .customer_id.nunique()
    )
    assert recommended.merge(held_out).customer_id.nunique() >= 1.05 * baseline_hits


@pytest.mark.usefixtures("tiny_limits")
def test_recommends_all_remaining_products_when_few_are_unpurchased(spark, awkward_dir):
    recommended = result(queries.product_recommendations, spark, awkward_dir)
    assert_complete_recommendations(recommended, read_purchases(awkward_dir, "<"))


def test_restock_plan_minimizes_expected_loss(spark):
    weekly_units = [3, 0, 1, 8, 2, 0, 5, 4]
    first_week = at("2024-01-01T12:00")
    sales = [
        (f"{week}-{unit}", week)
        for week, units in enumerate(weekly_units)
        for unit in range(units)
    ]
    shop = make_shop(
        spark,
        stores=[("S", None, None, None)],
        orders=[
            (key, "C", "S", first_week + timedelta(weeks=week), "$7.00")
            for key, week in sales
        ],
        items=[(key, key, "PIE") for key, _ in sales],
        supplies=[
            ("box", None, "PIE", "$1.50", False),
            ("cream", None, "PIE", "$3.00", True),
            ("glaze", None, "PIE", "$0.75", None),
            ("unsold", None, "TEA", "$1.00", True),
        ],
    )
    margin = 7.00 - 5.25
    overage_cost = {
        "box": 1.50 * restocking.HOLDING_COST_SHARE,
        "cream": 3.00,
        "glaze": 0.75,
    }

    def expected_loss(supply, stock):
        return np.mean(
            [
                max(stock - n, 0) * overage_cost[supply] + max(n - stock, 0) * margin
                for n in weekly_units
            ]
        )

    plan = restocking.build_restock_plan(
        shop, date(2024, 2, 26), half_life_weeks=np.inf
    )
    rows = to_sorted_tuples(
        plan, "supply_id", "order_units", "expected_left", "expected_short"
    )
    assert [row[:2] for row in rows] == [("box", 8), ("cream", 1), ("glaze", 4)]
    for supply, _, surplus, shortage in rows:
        min_loss = min(expected_loss(supply, stock) for stock in range(10))
        assert surplus * overage_cost[supply] + shortage * margin == pytest.approx(
            min_loss
        )


def test_stock_projection_nets_plan_against_on_hand_stock(spark):
    plan_rows = [("S", "cream", 9, 7.0), ("S", "box", 5, 3.5)]
    plan_schema = (
        "store_id string, supply_id string, order_units long, mean_units double"
    )
    stock_counts = [(1, "S", "cream", 4), (2, "S", "cream", 2), (3, "S", "cream", -5)]
    shelf_lives = [(1, "cream", 9), (2, "cream", 2), (3, "cream", 0), (4, "box", None)]
    projection = restocking.project_stock(
        make_df(spark, plan_schema, plan_rows),
        make_df(
            spark,
            "stock_counts",
            [*stock_counts, (4, None, "box", 1), (5, "T", "cream", 3)],
        ),
        make_df(spark, "shelf_lives", shelf_lives),
    )
    assert to_sorted_tuples(projection) == [
        ("S", "box", 0, 5, 0.5, None, 5, 0.0, None),
        ("S", "cream", 6, 9, 1.0, 2, 3, 6.0, 4.0),
        ("T", "cream", 3, 0, 0.0, 2, 0, None, 3.0),
    ]


def test_stock_outlook_reconciles_with_stock_counts(spark, sample_dir):
    valid_counts_sql = (
        "FROM stock_counts WHERE units > 0 AND store_id || supply_id IS NOT NULL"
    )
    outlook = result(queries.stock_outlook, spark, sample_dir)
    assert outlook.on_hand.sum() == table(sample_dir, valid_counts_sql).units.sum()


@pytest.mark.parametrize(
    "folder, narrow_width", [("sample_dir", 4), ("awkward_dir", 100)]
)
def test_centrality_matches_exact_solution(
    spark, request, configure, folder, narrow_width
):
    configure({NARROW_WIDTH_SETTING: narrow_width})
    data_dir = request.getfixturevalue(folder)
    weights = table(
        data_dir,
        """SELECT a.sku, b.sku AS other, count(DISTINCT order_id) AS weight
           FROM shop_items a JOIN shop_items b USING (order_id)
           WHERE a.sku <> b.sku GROUP BY ALL""",
    ).pivot_table("weight", "sku", "other", fill_value=0)
    actual = (
        result(report_queries.product_centrality, spark, data_dir)
        .set_index("sku")
        .sort_index()
    )
    assert actual.partners.to_dict() == (weights > 0).sum().to_dict()
    coefficients = np.eye(len(weights)) - 0.85 * (weights / weights.sum()).to_numpy()
    expected = np.linalg.solve(coefficients, np.full(len(weights), 0.15 / len(weights)))
    assert actual.score.to_numpy() == pytest.approx(expected, rel=0.001)


def test_restock_plan_covers_all_history_and_beats_last_week_baseline(spark, data_dir):
    start = queries.HELD_OUT_WEEKS
    weekly_counts_sql = ", ".join(
        f"count(*) FILTER (week = {n}) AS week{n + 1}" for n in range(-1, 4)
    )
    weekly_usage = table(
        data_dir,
        f""", dated AS (
            SELECT *, floor((order_date - DATE '{start}') / 7) AS week,
                   amount / count(*) OVER (PARTITION BY order_id) AS price
            FROM sales),
        used AS (
            SELECT store_id, sku, {weekly_counts_sql} FROM dated SEMI JOIN shop_stores ON store_id = id
            GROUP BY store_id, sku HAVING min(week) < 0),
        prices AS (SELECT sku, avg(price) AS price FROM dated WHERE week < 0 GROUP BY sku),
        costs AS (SELECT sku, sum(supply_cost) AS unit_cost FROM costed GROUP BY sku)
        SELECT used.*, supply_id, greatest(price - unit_cost, 0) AS margin,
               greatest(supply_cost::DOUBLE, 0) * if(NOT perishable, 0.02, 1) AS waste
        FROM used JOIN costed USING (sku) JOIN costs USING (sku) JOIN prices USING (sku)""",
    )
    plan = (
        restocking.build_restock_plan(Shop.from_folder(spark, data_dir), start)
        .toArrow()
        .to_pandas()
    )
    evaluation = weekly_usage.merge(
        plan, on=["store_id", "supply_id"], validate="one_to_one"
    )
    assert len(evaluation) == len(weekly_usage) == len(plan)

    def loss(stock, usage):
        return np.maximum(
            (stock - usage) * evaluation.waste, (usage - stock) * evaluation.margin
        ).sum()

    for week in range(1, 5):
        usage, previous_usage = evaluation[f"week{week}"], evaluation[f"week{week - 1}"]
        assert loss(evaluation.order_units, usage) < loss(previous_usage, usage)


def test_weeks_before_store_opening_do_not_count_as_zero_demand(spark):
    opened_at = {
        "old": at("2024-01-01"),
        "new": at("2024-02-12"),
        "not yet": at("2025-01-01"),
    }
    days = ["2024-02-12", "2024-02-25"]
    shop = make_shop(
        spark,
        stores=[(store, None, time, None) for store, time in opened_at.items()],
        orders=[
            (store + day, "C", store, at(day), "$4")
            for store in opened_at
            for day in days
        ],
        items=[
            (store + day, store + day, "PIE") for store in opened_at for day in days
        ],
        supplies=[("cream", None, "PIE", "$2", True)],
    )
    plan = restocking.build_restock_plan(
        shop, date(2024, 2, 26), half_life_weeks=np.inf
    )
    actual = to_sorted_tuples(plan, "store_id", "mean_units", "order_units")
    assert actual == [("new", 1.0, 1), ("not yet", 1.0, 1), ("old", 0.25, 0)]


@pytest.mark.parametrize(
    "model",
    [
        lambda shop: customers.predict_repeat_purchases(shop.orders, CUTOFF).drop(
            "returned"
        ),
        lambda shop: prices.learn_prices(shop, CUTOFF),
        lambda shop: demand.forecast_demand(shop, CUTOFF).drop("actual_units"),
        lambda shop: restocking.build_restock_plan(shop, CUTOFF),
        lambda shop: recommendations.recommend(shop, CUTOFF),
    ],
    ids=["returns", "prices", "forecast", "restocking", "recommendations"],
)
def test_held_out_orders_do_not_leak_into_models(spark, sample_dir, model):
    shop = Shop.from_folder(spark, sample_dir)
    training_shop = shop.with_tables(
        orders=shop.orders.where(F.col("ordered_at") < utc_midnight(CUTOFF))
    )
    assert_tables_equal(model(shop).toArrow(), model(training_shop).toArrow())


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_clusters,
        queries.customer_return_model,
        queries.sku_price_model,
        queries.demand_forecast,
        queries.supply_restock_plan,
        queries.product_recommendations,
    ],
)
def test_models_return_finite_values_for_edge_cases_and_no_rows_for_empty_input(
    spark, awkward_dir, empty_dir, query
):
    actual = result(query, spark, awkward_dir)
    assert len(actual)
    assert np.isfinite(actual.select_dtypes("number")).all(axis=None)
    empty_df = query(spark, empty_dir)
    assert empty_df.columns == list(actual.columns)
    assert empty_df.isEmpty()


def test_fewer_distinct_customers_than_clusters(spark):
    for keys in ("a", "abc"):
        shop = make_shop(
            spark, orders=[(key, key, "S", at("2024-01-01"), "$5") for key in keys]
        )
        clustered = customers.cluster_customers(shop.orders, queries.HISTORY_END)
        assert to_sorted_tuples(clustered, "customer_id", "cluster") == [
            (key, 0) for key in keys
        ]
