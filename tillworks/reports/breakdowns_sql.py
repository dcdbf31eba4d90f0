"""DuckDB SQL equivalents of the breakdown queries."""

from tillworks.functions.duckdb_sql import parse_money_sql
from tillworks.reports.queries_sql import PRODUCTS

ORDER_AMOUNTS = f"SELECT *, {parse_money_sql('order_total')} AS amount FROM shop_orders"

ITEM_CATEGORIES = "SELECT *, substr(sku, 1, 3) AS category FROM shop_items"

ITEMS_PER_SKU = "SELECT sku, count(*) AS count FROM shop_items GROUP BY sku"

SKU_RANKS = f"""
SELECT row_number() OVER (ORDER BY count DESC, sku NULLS LAST) AS rank, * FROM ({ITEMS_PER_SKU})"""

SKU_REACH = (
    f"WITH {PRODUCTS} SELECT sku, unique_customers, stores_sold_in FROM sku_totals"
)

SKU_REVENUE = f"WITH {PRODUCTS} SELECT sku, total_sales, total_revenue FROM sku_totals"

SKUS_BY_SALES = f"{SKU_REVENUE} ORDER BY total_sales DESC, sku NULLS LAST"

TOP_EARNING_SKUS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, sku NULLS LAST) AS INT)
           AS rank, *
FROM ({SKU_REVENUE}) QUALIFY rank <= 20"""

CATEGORY_TOTALS = f"WITH {PRODUCTS} SELECT * FROM categories"

SOLD_SKUS_WITH_SUPPLIES = f"""
WITH {PRODUCTS}
SELECT sku, total_sales, total_revenue, supply_id, supply_name, supply_cost, perishable
FROM products"""

PRODUCT_COSTS = f"""
WITH {PRODUCTS}
SELECT sku, supply_id, product, coalesce(supply_cost, 0.00) AS supply_cost FROM products"""

PRODUCT_MARGINS = f"""
WITH {PRODUCTS}
SELECT sku, supply_id, avg_revenue_per_sale, gross_profit, gross_margin_pct FROM products"""

CATALOG_REPORT = f"""
WITH {PRODUCTS}
SELECT supply_id, product, sku, total_sales, unique_customers, stores_sold_in, total_revenue,
       avg_revenue_per_sale, supply_cost, gross_profit, gross_margin_pct
FROM products"""

SUPPLY_USAGE = f"WITH {PRODUCTS} SELECT * FROM usage"

SUPPLY_LABELS = f"""
SELECT id AS supply_id, coalesce(nullif(name, ''), 'Unknown') AS list_label,
       coalesce(nullif(name, ''), 'SKU: ' || sku, 'Unknown') AS headline_label,
       CASE WHEN perishable THEN 'Yes' ELSE 'No' END AS perishable_label,
       coalesce({parse_money_sql("cost")}, 0.00) AS supply_cost
FROM shop_supplies"""
