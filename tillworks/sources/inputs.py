"""Input table readers and the ``Shop`` container for the five shop tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.evolution import conform_to_schema
from tillworks.sources.pages import PageArchive
from tillworks.sources.schemas import INPUT_SCHEMAS, PAGES, SHOP_PREFIX
from tillworks.storage.dataset import Dataset


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_SCHEMAS`` tables with its declared schema.

    ``data_dir`` is a dataset populated by loads, or an export with a ``<name>.parquet`` per table.
    """
    dataset = Dataset.at(spark, data_dir)
    if dataset is None:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    if name == PAGES:
        return PageArchive.of(dataset).read()
    return _select_declared_columns(dataset.read(name.removeprefix(SHOP_PREFIX)), name)


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop lineage and inferred columns, whose names could collide with report columns."""
    if name not in INPUT_SCHEMAS:
        return df
    return conform_to_schema(df, INPUT_SCHEMAS[name])


@dataclass(frozen=True)
class Shop:
    """The five source tables for reports, each read lazily on access.

    ``saved_sales`` is set by ``reports.sales.with_materialized_sales``.
    """

    table: Callable[[str], DataFrame]
    saved_sales: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Create a shop backed by the tables in ``data_dir``; see ``read_input``."""
        return cls(lambda name: read_input(spark, data_dir, SHOP_PREFIX + name))

    @classmethod
    def from_dataset(cls, dataset: Dataset) -> Shop:
        """Create a shop pinned to the dataset's current version, unaffected by later commits."""
        version = dataset.version
        return cls(
            lambda name: _select_declared_columns(
                dataset.read(name, version), SHOP_PREFIX + name
            )
        )

    def with_tables(self, **tables: DataFrame) -> Shop:
        """Return a new shop with the given tables overridden, e.g. filtered to a date range."""
        return Shop(lambda name: tables[name] if name in tables else self.table(name))

    @property
    def orders(self) -> DataFrame:
        """One row per order: id, customer_id, store_id, ordered_at, order_total."""
        return self.table("orders")

    @property
    def customers(self) -> DataFrame:
        """One row per customer: id, name."""
        return self.table("customers")

    @property
    def items(self) -> DataFrame:
        """One row per unit sold, with no price: id, order_id, sku."""
        return self.table("items")

    @property
    def supplies(self) -> DataFrame:
        """One row per ingredient or packaging of a SKU: id, name, sku, cost, perishable."""
        return self.table("supplies")

    @property
    def stores(self) -> DataFrame:
        """One row per store (a fixed-size table): id, name, opened_at, tax_rate."""
        return self.table("stores")
