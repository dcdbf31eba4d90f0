"""Analyses produced by a pipeline run. Each is a set of reports; per-SKU totals are shared."""

import logging
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import is_malformed_amount
from tillworks.operators.joins import join_lookup
from tillworks.operators.ranking import ranking_order
from tillworks.reports import customers, products, stores, supplies
from tillworks.reports.sales import REACH_COLUMNS, sku_sales
from tillworks.session import run_concurrently
from tillworks.sources.inputs import Shop
from tillworks.storage.scratch import materialize

logger = logging.getLogger(__name__)


class UnreadableMoneyError(ValueError):
    """Raised in strict mode when a money value used by the analysis cannot be parsed."""


@dataclass(frozen=True)
class AnalysisResult:
    """Reports keyed by name, plus the error message if they are fallback reports."""

    reports: dict[str, DataFrame]
    failure: str | None = None


def format_error(error: Exception) -> str:
    """Return the exception type and the first line of its message."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


class SalesAnalysis:
    """Runs the analyses for one shop.

    All items are joined to their orders once to compute the base totals. Distinct customer and
    store counts are several times more expensive, so they are computed only for SKUs that appear
    in a report. With ``reach=False`` they are skipped and those columns are null.
    """

    def __init__(self, shop: Shop, reach: bool = True):
        self.shop = shop
        self.reach = reach

    def products(self, strict: bool = False) -> AnalysisResult:
        """Return top products, best seller and category sales, or fall back to SKU counts on error.

        Malformed amounts become null. With ``strict``, any that feed a metric trigger the fallback.
        """
        try:
            if strict:
                self._require_readable_money()
            return AnalysisResult(self._product_reports)
        except Exception as error:
            logger.warning(
                "Product analysis falls back to SKU counts. %s", format_error(error)
            )
            return AnalysisResult(
                {"sku_counts": products.sku_counts(self.shop.items)},
                format_error(error),
            )

    def supplies(self) -> AnalysisResult:
        """Return the supply chain report."""
        report = supplies.supply_performance(self._leaders, self.shop.supplies)
        return AnalysisResult({"supply_performance": report})

    def overview(self) -> AnalysisResult:
        """Return the store, customer and supply usage reports."""
        usage_inputs = self._totals, self.shop.supplies
        return AnalysisResult(
            {
                "store_performance": stores.store_performance(self.shop),
                "customer_patterns": customers.customer_patterns(self.shop),
                "customer_segments": customers.customer_segments(self.shop),
                "perishable_comparison": supplies.perishable_comparison(*usage_inputs),
                "supply_utilization": supplies.supply_utilization(*usage_inputs),
            }
        )

    @cached_property
    def _totals(self) -> DataFrame:
        null_columns = dict.fromkeys(REACH_COLUMNS, F.lit(None).cast("bigint"))
        return materialize(sku_sales(self.shop).drop(*REACH_COLUMNS)).withColumns(
            null_columns
        )

    @cached_property
    def _leaders(self) -> DataFrame:
        """Per-SKU totals covering every SKU that can appear in the product and supply reports."""
        if not self.reach:
            return self._totals
        ordering = ranking_order("total_sales", ["sku"])
        supplied = self._totals.join(
            self.shop.supplies.select("sku").distinct(), "sku", "semi"
        )
        top_skus = self._totals.orderBy(*ordering).limit(products.TOP_PRODUCTS)
        top_skus = top_skus.union(
            supplied.orderBy(*ordering).limit(supplies.TOP_SUPPLIES)
        ).select("sku")
        items = join_lookup(
            self.shop.items,
            F.broadcast(top_skus),
            ["sku"],
            "left_semi",
            nulls_match=True,
        )
        return materialize(sku_sales(self.shop.with_tables(items=items)))

    @cached_property
    def _product_reports(self) -> dict[str, DataFrame]:
        """The three product reports, evaluated eagerly so that errors trigger the fallback."""
        if self._totals.isEmpty():
            logger.warning(
                "There are no sales to analyze. Have orders and items been loaded?"
            )
        top_products, category_sales = run_concurrently(
            self._totals.sparkSession,
            [
                lambda: materialize(
                    products.top_products(self._leaders, self.shop.supplies)
                ),
                partial(products.category_sales, self._totals),
            ],
        )
        return {
            "top_products": top_products,
            "best_seller": products.best_seller(top_products),
            "category_sales": category_sales,
        }

    def _require_readable_money(self) -> None:
        if sale_count := self._totals.agg(F.sum("unreadable_totals")).first()[0]:
            raise UnreadableMoneyError(
                f"{sale_count} sales have an order total that cannot be read"
            )
        malformed_supplies = self.shop.supplies.filter(is_malformed_amount("cost"))
        if supply_count := malformed_supplies.join(
            self._totals, "sku", "left_semi"
        ).count():
            raise UnreadableMoneyError(
                f"{supply_count} used supplies have a cost that cannot be read"
            )
