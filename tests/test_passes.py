"""Jobs minimize scans of large tables while still handling edge cases correctly."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.tables import at, make_df, make_load_row, make_page_row, to_sorted_tuples
from tillworks.plans.supply_costs import compute_historical_costs


@pytest.fixture
def noting_reads(spark, monkeypatch):
    """Record the row count of each input directory for every write and count in a with block."""

    @contextmanager
    def track_reads():
        row_counts, df_class = [], type(spark.range(0))

        def instrument(action, get_df):
            def wrapper(self, *args):
                rows_by_dir = Counter()
                for path in (urlparse(file).path for file in get_df(self).inputFiles()):
                    rows_by_dir[path.rpartition("/")[0]] += pq.read_metadata(
                        path
                    ).num_rows
                row_counts.extend(rows_by_dir.values())
                return action(self, *args)

            return wrapper

        with monkeypatch.context() as patch:
            tracked_write = instrument(
                DataFrameWriter.parquet, lambda writer: writer._df
            )
            patch.setattr(DataFrameWriter, "parquet", tracked_write)
            patch.setattr(df_class, "count", instrument(df_class.count, lambda df: df))
            yield row_counts

    return track_reads


def order(order_id, total):
    return order_id, "c", "s", None, total


def compute_historic_costs(spark, sales, stored_supplies, updates):
    """Compute historical costs, with each update arriving in a separate load at its given time."""
    pages = []
    for load_id, (timestamp, supply_id, sku, cost) in enumerate(updates):
        record = {"id": supply_id, "sku": sku, "cost": cost}
        *page_key, _, status, body = make_page_row(load_id, "supplies", 1, [record])
        pages.append((*page_key, at(timestamp), status, body))
    supplies = [
        (supply_id, None, sku, cost, None) for supply_id, sku, cost in stored_supplies
    ]
    sales_df = make_df(spark, "sku string, ordered_at timestamp", sales)
    inputs = make_df(spark, "shop_supplies", supplies), make_df(
        spark, "api_pages", pages * 2
    )
    return to_sorted_tuples(compute_historical_costs(sales_df, *inputs))


def test_sales_with_equal_cost_are_aggregated_before_materializing(spark, noting_reads):
    sales = [
        ("TEA", at("2024-01-01") + timedelta(hours=hour)) for hour in range(30 * 24)
    ]
    prices = {"2024-01-02": "$1", "2024-01-11": "$2", "2024-01-29": "$2"}
    updates = [(day, "leaf", "TEA", cost) for day, cost in prices.items()]
    with noting_reads() as row_counts:
        costs = compute_historic_costs(spark, sales, [("leaf", "TEA", "$1")], updates)
    assert costs == [("TEA", date(2024, 1, 1), 720, 1200, 1440, 240)]
    assert max(row_counts) < 10


def test_historical_costs_are_exact_at_cost_change_and_month_boundaries(spark):
    prices = {"2024-02-01": "$10", "2024-02-10": "$100", "2024-02-20": "$1,000"}
    updates = [(day, "leaf", "TEA", cost) for day, cost in prices.items()]
    updates += [("2024-02-05", None, "TEA", "$7"), ("2024-02-05", "lid", None, "$7")]
    stored_supplies = [
        *[("leaf", "TEA", "$1")] * 2,
        ("lid", "JAM", "$2"),
        ("cup", "JAM", None),
    ]
    timestamps = [
        at(day) + timedelta(microseconds=offset)
        for day in prices
        for offset in (-1, 0, 0, 1)
    ]
    sales = [("TEA", timestamp) for timestamp in [*timestamps, at("2024-03-01"), None]]
    sales += [
        (sku, at(day))
        for sku in ("JAM", "", None)
        for day in ("2024-02-04", "2024-02-05")
    ]
    assert compute_historic_costs(spark, sales, stored_supplies, updates) == [
        ("", date(2024, 2, 1), 2, 0, 0, 0),
        ("JAM", date(2024, 2, 1), 2, 2, 0, -2),
        ("TEA", date(2024, 1, 1), 1, 1, 1000, 999),
        ("TEA", date(2024, 2, 1), 11, 3440, 11000, 7560),
        ("TEA", date(2024, 3, 1), 1, 1000, 1000, 0),
    ]
    assert compute_historic_costs(spark, [], [], []) == []
