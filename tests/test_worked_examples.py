"""Test queries on a small synthetic shop dataset against manually calculated results."""

from datetime import datetime
from math import sqrt

import pytest

from tests.tables import (
    at,
    make_load_row,
    make_page_row,
    to_sorted_tuples,
    write_inputs,
)
from tillworks.cli import get_queries_by_name

EARLY = at("2025-01-10T00:00")
LATE = at("2025-01-20T00:00")

ORDERS = [
    ("o1", "ann", "S", at("2024-01-01T10:00"), "$10.00"),
    ("o2", "ann", "S", at("2024-01-08T10:30"), "$4.00"),
    ("o3", "bob", "S", at("2024-01-09T23:00"), "$6.00"),
    ("o4", "ann", "S", at("2024-02-01T09:00"), "n/a"),
    ("o5", "ghost", None, None, "$1.00"),
]
BASKETS = {
    "o1": ["TEA-1", "TEA-1", "PIE-1"],
    "o2": ["TEA-1"],
    "o3": ["TEA-1"],
    "o4": ["TEA-1", "PIE-1", "PIE-1", "JAM-1"],
    "lost": [None],
}
SHOP = {
    "shop_orders": ORDERS,
    "shop_items": [
        (f"{order_id}.{item_index}", order_id, sku)
        for order_id, skus in BASKETS.items()
        for item_index, sku in enumerate(skus)
    ],
    "shop_customers": [("ann", "Ann"), ("bob", "Bob"), ("idle", None)],
    "shop_stores": [("S", "Square", None, None), ("T", "Tower", None, None)],
    "shop_supplies": [
        ("leaf", "Leaf", "TEA-1", "$0.50", True),
        ("cup", None, "TEA-1", "free", False),
        ("dough", "", "PIE-1", "$1.00", None),
    ],
    "order_feed": [
        (1, 1, EARLY, *ORDERS[0]),
        (2, 1, EARLY, *ORDERS[1][:4], "$5.00"),
        *[(3, 1, EARLY, *ORDERS[1][:4], "$7.00")] * 2,
        (4, 1, EARLY, None, *ORDERS[2][1:]),
        (5, 2, LATE, *ORDERS[1]),
        (6, 2, LATE, "o6", "bob", "T", at("2024-12-31T23:59"), "$3.00"),
    ],
    "item_feed": [
        (1, 1, EARLY, "a", "o1", "TEA-1"),
        *[(2, 1, EARLY, "a", "o1", "TEA-1")] * 2,
        (3, 1, EARLY, None, "o1", "TEA-1"),
        (4, 2, LATE, "a", "o1", "PIE-1"),
    ],
    "api_loads": [make_load_row(1, max_pages=2)],
    "api_pages": [
        make_page_row(
            1, "orders", 1, [{"id": "o1", "tip": 1}, 5, {"id": 12, "tip": 2.5}]
        ),
        make_page_row(
            1,
            "orders",
            3,
            [{"id": "o9", "pay": {"at": "2025-01-01T00:00:00"}}, {"id": "o2"}],
        ),
        make_page_row(2, "orders", 1, [{"id": "o9", "tags": []}, {"id": 12}]),
        make_page_row(
            1, "supplies", 1, [{"id": "cup", "sku": "PIE-1", "cost": 2}, {"id": "cup"}]
        ),
        make_page_row(
            1, "supplies", 2, [{"id": "leaf", "sku": "TEA-1", "perishable": "yes"}]
        ),
        *[make_page_row(1, "items", 1, "busy", 503)] * 2,
        make_page_row(2, "items", 1, "busy", 503),
        make_page_row(1, "items", 2, ' [{"id"'),
        *(make_page_row(2, "items", page_number, []) for page_number in (2, 3, 4)),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the shop dataset with optional table overrides."""
    queries = get_queries_by_name()
    return lambda name, **overrides: queries[name](
        spark, write_inputs(tmp_path, SHOP | overrides)
    )


def format_rows(rows):
    def format_value(value):
        return str(value.date() if isinstance(value, datetime) else value)

    return [" ".join(map(format_value, row)) for row in to_sorted_tuples(rows)]


def test_order_value_outliers_excludes_boundary_values(run):
    amounts = ["3.99", "10", "10", "11", "12", "12", "18", "18.01"]
    orders = [
        (f"o{index}", None, "S", None, amount) for index, amount in enumerate(amounts)
    ]
    assert format_rows(run("order_value_outliers", shop_orders=orders)) == [
        "o0 S 3.99 10.00 12.00 low",
        "o7 S 18.01 10.00 12.00 high",
    ]


def test_skus_are_sorted_by_sales_descending(run):
    assert [row.sku for row in run("skus_by_sales").collect()] == [
        "TEA-1",
        "PIE-1",
        "JAM-1",
    ]
