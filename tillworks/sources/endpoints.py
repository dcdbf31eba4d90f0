"""Endpoint registry. To load another table, add an ``Endpoint``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Lineage columns stored on each loaded row. A merge keeps the row with the highest origin tuple.
ORIGIN = ("load_id", "page", "pos")

NO_LAST_PAGE = 2**31 - 1

TEXT = StringType()
TIME = TimestampType()
FLAG = BooleanType()


class Discovery(Enum):
    """Schema discovery mode, which controls the undeclared fields that are loaded."""

    NONE = "none"
    TOP_LEVEL = "top_level"
    NESTED = "nested"


@dataclass(frozen=True)
class Endpoint:
    """A paginated API endpoint and its target table of the same name.

    Attributes:
        primary_key: The fields that identify a record.
        last_page: The last page to read when the load sets no limit. By default a scan continues
            until there are no more records.
        columns: The declared fields and their types.
        discovery: How to handle undeclared fields. ``TOP_LEVEL`` adds a column per scalar field.
            ``NESTED`` also flattens objects and creates a child table for each array.
        key_type: The type of undeclared key fields. By default it is inferred from the first
            non-empty load; see ``records.infer_key_types``. Unlike other inferred types it is
            never widened, so records with a mismatched key type are rejected.
        path: The URL path. Defaults to ``/<name>``.
    """

    name: str
    primary_key: tuple[str, ...] = ("id",)
    last_page: int = NO_LAST_PAGE
    columns: Mapping[str, DataType] = field(default_factory=dict)
    discovery: Discovery = Discovery.NESTED
    key_type: DataType | None = None
    path: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.primary_key, str) or not self.primary_key:
            raise ValueError(
                f"endpoint {self.name} needs a tuple of one or more key fields"
            )
        if reserved := set(self.schema.names) & set(ORIGIN):
            raise ValueError(
                f"endpoint {self.name} declares reserved columns {sorted(reserved)}"
            )

    @property
    def schema(self) -> StructType:
        """The schema of the key and declared columns. Untyped key fields default to string."""
        types = dict.fromkeys(self.primary_key, self.key_type or TEXT) | dict(
            self.columns
        )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    @property
    def untyped_key(self) -> list[str]:
        """The key fields whose type must be inferred."""
        return [
            name
            for name in self.primary_key
            if not self.key_type and name not in self.columns
        ]


def _define_endpoint(table_name: str, last_page: int, **columns: DataType) -> Endpoint:
    return Endpoint(
        table_name, ("id",), last_page, columns, Discovery.NONE, key_type=TEXT
    )


# Shop endpoints with their default last pages and documented fields. Amounts arrive as strings.
ORDERS = _define_endpoint(
    "orders", 100, customer_id=TEXT, store_id=TEXT, ordered_at=TIME, order_total=TEXT
)
CUSTOMERS = _define_endpoint("customers", 50, name=TEXT)
ITEMS = _define_endpoint("items", 100, order_id=TEXT, sku=TEXT)
SUPPLIES = _define_endpoint(
    "supplies", 20, name=TEXT, sku=TEXT, cost=TEXT, perishable=FLAG
)
STORES = _define_endpoint("stores", 5, name=TEXT, opened_at=TIME, tax_rate=TEXT)

SHOP_ENDPOINTS = (ORDERS, CUSTOMERS, ITEMS, SUPPLIES, STORES)
SHOP_TABLES = tuple(endpoint.name for endpoint in SHOP_ENDPOINTS)
