"""Builders for small test input tables. All data, including malformed page bodies, is synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.operators.overlap import NARROW_WIDTH_SETTING
from tillworks.operators.skew import SLICE_ROWS_SETTING
from tillworks.sources.inputs import Shop
from tillworks.sources.schemas import INPUT_SCHEMAS, SHOP_PREFIX
from tillworks.storage.table import BUCKET_BYTES_SETTING

# Low thresholds so that small inputs exercise the code paths for large groups and tables.
TINY_LIMITS = {
    SLICE_ROWS_SETTING: 6,
    NARROW_WIDTH_SETTING: 3,
    BUCKET_BYTES_SETTING: 1500,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


FETCHED_AT = at("2025-01-10T12:00")


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a StructType, a DDL string or an input table name."""
    return spark.createDataFrame(
        _to_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_shop(spark: SparkSession, **tables: Iterable[tuple]) -> Shop:
    """Create a Shop from the given rows. Unspecified tables are empty."""
    return Shop(lambda name: make_df(spark, SHOP_PREFIX + name, tables.get(name, [])))


def make_page_row(
    load_id: int,
    endpoint: str,
    page_number: int,
    body: object,
    status: int | None = 200,
) -> tuple:
    """Build an ``api_pages`` row. List bodies are serialized to JSON; strings are used as is."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return load_id, endpoint, page_number, FETCHED_AT, status, body_text


def make_load_row(
    load_id: int, start_page: int | None = None, max_pages: int | None = None
) -> tuple:
    """Build an ``api_loads`` row for a load that took two seconds."""
    return load_id, FETCHED_AT, FETCHED_AT + timedelta(seconds=2), start_page, max_pages


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_arrow_table(schema: StructType | str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with frequent nulls, ties, duplicates, boundary values and hot keys."""
    generator = _EdgeCaseGenerator(seed)
    loads = [
        make_load_row(1),
        make_load_row(2, 3, 0),
        make_load_row(3, None, 7),
        make_load_row(4, 9, 4),
        make_load_row(5, 1, 2**31 - 1),
    ]
    return {
        "shop_orders": [(key, *generator.order()) for key in generator.order_ids[:70]],
        "shop_items": [(key, *generator.item()) for key in generator.item_ids[:260]],
        "shop_customers": [
            (key, generator.name()) for key in [*generator.customers[:-2], "idle"]
        ],
        "shop_supplies": [(f"u{index}", *generator.supply()) for index in range(40)],
        "shop_stores": [
            (key, *generator.store()) for key in [*generator.stores[:-2], "idle"]
        ],
        "api_loads": [
            *loads,
            (0, FETCHED_AT, None, None, None),
            (-1, FETCHED_AT, FETCHED_AT, 1, 500),
        ],
        "api_pages": generator.with_copies(generator.pages()),
        "order_feed": generator.with_copies(
            generator.feed(generator.order_ids, generator.order)
        ),
        "item_feed": generator.with_copies(
            generator.feed(generator.item_ids, generator.item)
        ),
    }


class _EdgeCaseGenerator(Random):
    order_ids = ["o", "", "O", " o", *(f"o{index}" for index in range(90))]
    item_ids = ["i", "", "I", "i ", *(f"i{index}" for index in range(300))]
    customers = [
        "c",
        "",
        "C",
        "c ",
        *(f"c{index}" for index in range(8)),
        "unknown",
        None,
    ]
    stores = ["s", "", "S", "s1", "unknown", None]
    skus = [
        "COF-1",
        "COF-2",
        "cof-1",
        "COF-1 ",
        "",
        "A",
        "ÉCL-1",
        "Ａ-1",
        "🍵TEA",
        "TEA-1",
        None,
    ]
    amounts = [
        "$10.00",
        "$0.00",
        "-$4.87",
        " 2.985$ ",
        "$1,125.26",
        "$.01",
        "n/a",
        "$1,000,000,000",
        None,
    ]
    moments = [
        at("2024-09-30T23:59:00"),
        at("2024-01-01T00:00:00"),
        at("2024-02-29T23:30:00"),
        at("2024-12-29T23:59:00"),
        at("2024-12-31T23:59:00"),
        at("2025-01-14T23:00:00"),
        at("1969-12-31T23:30:00"),
    ]

    def skewed(self, values: list) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def name(self) -> str | None:
        return self.choice(["Ada", "", "  ", 'é\t"x"\n', "🍵", None])

    def moment(self) -> datetime | None:
        seconds = self.choice(
            [0, 0, 59.999999, 60, 60.000001, 1800, 1860, 3660.5, 7 * 86400]
        )
        return (
            None
            if self.random() < 0.1
            else self.skewed(self.moments) + timedelta(0, seconds)
        )

    def order(self) -> tuple:
        if self.random() < 0.3:
            return (
                "c",
                "s",
                self.moments[0] + timedelta(0, self.choice([0, 60, 121])),
                "$10.00",
            )
        customer = self.choice(self.customers)
        store = self.skewed(self.stores)
        return customer, store, self.moment(), self.choice(self.amounts)

    def item(self) -> tuple:
        return self.skewed([*self.order_ids[::2], None]), self.skewed(self.skus)

    def supply(self) -> tuple:
        perishable = self.choice([True, False, None])
        return (
            self.name(),
            self.skewed([*self.skus[2:], "unsold"]),
            self.choice(self.amounts),
            perishable,
        )

    def store(self) -> tuple:
        return (
            self.name(),
            self.moment(),
            self.choice(["0.0675", " .2 ", "0", "6.75%", "1.", None]),
        )

    def feed(self, ids: list, generate_values) -> list[tuple]:
        start = at("2025-01-15T21:00")
        return [
            (
                3 * seq,
                seq // 40,
                start + timedelta(minutes=2 * seq),
                self.skewed([*ids, None]),
                *generate_values(),
            )
            for seq in range(200)
        ]

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def pages(self) -> list[tuple]:
        endpoints = [
            "orders",
            "customers",
            "items",
            "supplies",
            "stores",
            "refunds",
            "Orders",
            "",
        ]
        page_numbers = [
            1,
            2,
            3,
            4,
            5,
            6,
            7,
            20,
            21,
            50,
            60,
            61,
            63,
            80,
            81,
            100,
            101,
            141,
            2**31 - 1,
        ]
        return [
            (
                load_id,
                endpoint,
                page_number,
                FETCHED_AT + timedelta(minutes=5 * self.randrange(30)),
                *self.answer(endpoint),
            )
            for load_id in range(1, 7)
            for endpoint in endpoints
            for page_number in self.sample(page_numbers, self.choice([0, 2, 5, 12]))
        ]

    def answer(self, endpoint: str) -> tuple:
        valid_body = json.dumps(
            [self.record(endpoint) for _ in range(self.randint(1, 4))], indent=1
        )
        edge_case_bodies = [
            valid_body[:-3],
            valid_body + "]",
            " [ ] ",
            "{ }",
            "null",
            "0.0",
            "false",
            '""',
            "true",
            "",
            None,
        ]
        body = (
            valid_body
            if self.random() < 0.7
            else self.choice([*edge_case_bodies, "<p>", '{"detail": "no"}'])
        )
        return self.choice([200] * 8 + [399, 400, 503, None]), body

    def record(self, endpoint: str) -> object:
        if self.random() < 0.1:
            return self.choice([None, 7, "skipped", '{"id": "o"}', [1], {}])
        raw_timestamp = self.choice(
            [
                "2024-05-01T10:00:00",
                "2024-05-01T23:00:00.250-05:00",
                "2024-02-30T00:00:00Z",
                "soon",
                5,
            ]
        )
        flag = self.choice([True, False, "unsure", None])
        order = self.order()
        item = self.item()
        supply = self.supply()
        fields = {
            "orders": {
                "id": self.skewed([*self.order_ids[60:], 12, None]),
                "customer_id": order[0],
                "store_id": order[1],
                "ordered_at": raw_timestamp,
                "order_total": self.choice([order[3], 4, 8.25]),
                "table_no": self.choice([12, "T4"]),
                "tip": self.choice([1, 2.5]),
                "note": self.name(),
                "payment": self.choice(
                    [
                        "cash",
                        {
                            "method": "card",
                            "card": {"brand": "b", "contactless": False},
                        },
                        {"card": 1},
                    ]
                ),
                "discounts": self.choice(
                    [
                        [],
                        "none",
                        [None, {"code": "A"}, 3],
                        [{"code": "B", "amount": "$1"}] * 2,
                    ]
                ),
            },
            "items": {
                "id": self.skewed(self.item_ids[250:]),
                "order_id": item[0],
                "sku": item[1],
            },
            "supplies": {
                "id": f"u{self.randint(35, 44)}",
                "sku": supply[1],
                "cost": supply[2],
                "perishable": flag,
            },
            "stores": {
                "id": self.choice(self.stores),
                "opened_at": raw_timestamp,
                "tax_rate": 0.065,
            },
            "refunds": {
                "refund_no": self.choice(
                    [1, 2, 3, 4, 2**63 - 1, 2**63, 1.5, "7", None]
                ),
                "order_id": item[0],
                "refunded_at": raw_timestamp,
                "amount": order[3],
                "approved": flag,
            },
        }.get(
            endpoint, {"id": self.choice([*self.customers, 1010]), "name": self.name()}
        )
        return dict(
            field
            for field in self.sample(list(fields.items()), len(fields))
            if self.random() < 0.9
        )
