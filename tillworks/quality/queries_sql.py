"""DuckDB SQL equivalents of the data quality queries."""

from tillworks.functions.duckdb_sql import SALES_CTES, parse_money_sql
from tillworks.sources.queries_sql import RECORDS, SCANS, text_field

_COLUMNS = {
    "orders": ("id", "customer_id", "store_id", "ordered_at", "order_total"),
    "customers": ("id", "name"),
    "items": ("id", "order_id", "sku"),
    "supplies": ("id", "name", "sku", "cost", "perishable"),
    "stores": ("id", "name", "opened_at", "tax_rate"),
}
_SECONDS = "(epoch_us(finished_at) - epoch_us(started_at)) / 1e6"

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM shop_{table}"
    for table in _COLUMNS
)

LOAD_STATS = f"""
WITH counts AS ({ROW_COUNTS}),
last_load AS (SELECT {_SECONDS} AS seconds FROM api_loads ORDER BY load_id DESC LIMIT 1)
SELECT *, CAST(NULL AS DOUBLE) AS records_per_second FROM counts
UNION ALL
SELECT 'total', CAST(sum(row_count) AS BIGINT),
       sum(row_count) / (SELECT seconds FROM last_load WHERE seconds > 0)
FROM counts"""

LOAD_THROUGHPUT = f"""
WITH {RECORDS},
loads AS (
    SELECT load_id, count(page) AS pages, count(*) FILTER (record_count > 0) AS data_pages,
           CAST(coalesce(sum(record_count), 0) AS BIGINT) AS records, {_SECONDS} AS seconds
    FROM api_loads LEFT JOIN fetched USING (load_id) GROUP BY load_id, seconds)
SELECT *, CASE WHEN seconds > 0 THEN loads.records / seconds END AS records_per_second FROM loads"""

_STORED_IDS = " UNION ALL ".join(
    f"SELECT '{table}' AS endpoint, id FROM shop_{table}" for table in _COLUMNS
)

SOURCE_RECONCILIATION = f"""
WITH {SCANS},
present AS ({_STORED_IDS} UNION ALL SELECT endpoint, {text_field("id")} FROM read_records),
listed AS (SELECT *, {text_field("id")} AS id FROM records WHERE endpoint IN {tuple(_COLUMNS)})
SELECT endpoint, id, count(*) AS times_listed, max(load_id) AS load_id,
       first(page ORDER BY load_id DESC, page DESC) AS page
FROM listed ANTI JOIN present USING (endpoint, id) WHERE id IS NOT NULL GROUP BY endpoint, id"""

PREVIEW_ROWS = "SELECT * FROM shop_orders ORDER BY id LIMIT 10"

REFERENTIAL_INTEGRITY = """
SELECT *, CASE WHEN reference IS NULL THEN 'null' ELSE 'unmatched' END AS problem FROM (
    SELECT 'order_customer' AS rule, o.id, o.customer_id AS reference
    FROM shop_orders o ANTI JOIN shop_customers c ON o.customer_id = c.id
    UNION ALL SELECT 'order_store', o.id, o.store_id
    FROM shop_orders o ANTI JOIN shop_stores s ON o.store_id = s.id
    UNION ALL SELECT 'item_order', i.id, i.order_id
    FROM shop_items i ANTI JOIN shop_orders o ON i.order_id = o.id
    UNION ALL SELECT 'item_supply', i.id, i.sku
    FROM shop_items i ANTI JOIN shop_supplies s ON i.sku = s.sku
    UNION ALL SELECT 'order_items', o.id, o.id
    FROM shop_orders o ANTI JOIN shop_items i ON i.order_id = o.id)"""


def _column_profile_sql(table: str, column: str) -> str:
    is_text = not column.endswith("_at") and column != "perishable"
    text_expr = f"CAST({column} AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       coalesce(max(alike), 0) AS top_count,
       CASE WHEN {is_text} THEN count(*) FILTER (trim({text_expr}, ' ') = '') END AS blank_count,
       CASE WHEN {is_text} THEN CAST(max(length({text_expr})) AS INT) END AS max_length
FROM (SELECT *, count({column}) OVER (PARTITION BY {column}) AS alike FROM shop_{table})"""


TABLE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table, columns in _COLUMNS.items()
    for column in columns
)

CLEAN_MONEY = f"""
SELECT *, {parse_money_sql("raw")} AS amount,
       CASE WHEN raw IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unreadable' ELSE 'ok' END
           AS status
FROM (SELECT 'orders' AS table_name, id, order_total AS raw FROM shop_orders
      UNION ALL SELECT 'supplies', id, cost FROM shop_supplies)"""

DUPLICATE_ORDERS = f"""
WITH {SALES_CTES},
baskets AS (SELECT order_id AS id, list(sku ORDER BY sku) AS skus FROM shop_items GROUP BY order_id)
SELECT id AS order_id, lag(id) OVER alike AS previous_order_id, customer_id, store_id, amount
FROM priced LEFT JOIN baskets USING (id)
WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND ordered_at IS NOT NULL
  AND amount IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, store_id, amount, skus ORDER BY ordered_at, id)
QUALIFY epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER alike) <= 60000000"""

ORDER_VALUE_OUTLIERS = f"""
WITH {SALES_CTES},
quartiles AS (
    SELECT store_id, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS q1,
           list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS q3
    FROM priced WHERE amount IS NOT NULL GROUP BY store_id)
SELECT id AS order_id, o.store_id, amount, q1, q3, if(amount < q1, 'low', 'high') AS side
FROM priced o JOIN quartiles q ON o.store_id IS NOT DISTINCT FROM q.store_id
WHERE amount < q1 - 3 * (q3 - q1) OR amount > q3 + 3 * (q3 - q1)"""

IMPLAUSIBLE_ORDERS = f"""
WITH {SALES_CTES}
SELECT id AS order_id, rule, store_id, ordered_at, amount FROM (
    SELECT 'placeholder_time' AS rule, * FROM priced WHERE epoch_us(ordered_at) = 0
    UNION ALL SELECT 'before_opening', o.* FROM priced o JOIN shop_stores s ON store_id = s.id
    WHERE ordered_at < opened_at AND epoch_us(ordered_at) <> 0
    UNION ALL SELECT 'zero_total', * FROM priced WHERE amount = 0
    UNION ALL SELECT 'negative_total', * FROM priced WHERE amount < 0)"""

SKU_VARIANTS = r"""
WITH spellings AS (
    SELECT sku, upper(regexp_replace(sku, '[^\pL\pN]', '', 'g')) AS letters,
           count(*) FILTER (sold) AS items, count(*) FILTER (NOT sold) AS supplies
    FROM (SELECT sku, true AS sold FROM shop_items UNION ALL SELECT sku, false FROM shop_supplies)
    GROUP BY sku)
SELECT sku, first(sku) OVER alike AS usual_sku, items, supplies FROM spellings WHERE letters <> ''
WINDOW alike AS (PARTITION BY letters ORDER BY items DESC, supplies DESC, sku)
QUALIFY sku <> usual_sku"""
