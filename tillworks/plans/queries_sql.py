"""DuckDB SQL reference queries for the expected output of the batch jobs."""

from tillworks.functions.duckdb_sql import (
    SALES_CTES,
    upsert_sql,
    parse_money_sql,
    priced_orders_sql,
    ratio_sql,
    total,
)
from tillworks.quality.queries_sql import LOAD_STATS
from tillworks.reports import queries_sql as reports
from tillworks.sources.queries_sql import (
    RECORDS,
    SCANS,
    boolean_field,
    text_field,
    typed_fields,
)

_FIELDS = {
    "orders": ("customer_id", "store_id", "ordered_at", "order_total"),
    "customers": ("name",),
    "items": ("order_id", "sku"),
    "supplies": ("name", "sku", "cost", "perishable"),
    "stores": ("name", "opened_at", "tax_rate"),
}
_ORDER_VALUES = ", ".join(_FIELDS["orders"])
_ALL_VALUES = ", ".join(
    dict.fromkeys(name for names in _FIELDS.values() for name in names)
)


def _latest_per_key_sql(rows: str, key: str = "id") -> str:
    """Build a query for the latest row per key. Stored rows have null lineage and rank last."""
    return f"""
    SELECT * FROM ({rows}) QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY load_id DESC NULLS LAST, page DESC, pos DESC) = 1"""


def loaded(records_table: str, onto_stored: bool) -> str:
    """Build the ``loaded`` CTE, containing the rows of all five tables after merging the records."""
    selects = [
        f"""SELECT endpoint, load_id, page, pos, {typed_fields("id", *fields)} FROM {records_table}
            WHERE endpoint = '{table}' AND {text_field("id")} IS NOT NULL"""
        for table, fields in _FIELDS.items()
    ]
    union_sql = " UNION ALL BY NAME ".join(
        [*selects, REOPENED_DATASET] if onto_stored else selects
    )
    return f"loaded AS ({_latest_per_key_sql(union_sql, 'endpoint, id')})"


LOADED_ROWS = f"SELECT endpoint, id, load_id, {_ALL_VALUES} FROM loaded"

REOPENED_DATASET = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS endpoint, * FROM shop_{table}" for table in _FIELDS
)

INGEST_ALL = f"WITH {SCANS}, {loaded('read_records', onto_stored=True)} {LOADED_ROWS}"

INGEST_RESTART = f"""
WITH {SCANS}, {loaded("read_records", onto_stored=True)}
SELECT endpoint, id, load_id, page, pos FROM loaded"""

LOAD_AUDIT = f"""
WITH {SCANS}, {loaded("read_records", onto_stored=False)},
outcomes AS (
    SELECT load_id, endpoint, 'current' AS outcome FROM loaded
    UNION ALL SELECT load_id, endpoint, 'failed' FROM fetched JOIN scans USING (load_id, endpoint)
    WHERE reason IS NOT NULL AND page BETWEEN first_page AND end_page
    UNION ALL SELECT load_id, endpoint, 'rejected' FROM read_records
    WHERE {text_field("id")} IS NULL)
SELECT load_id, endpoint, count(*) FILTER (outcome = 'current') AS current_rows,
       count(*) FILTER (outcome = 'failed') AS failed_pages,
       count(*) FILTER (outcome = 'rejected') AS rejected_records
FROM outcomes GROUP BY load_id, endpoint"""

PAGES_TO_RETRY = f"""
WITH {SCANS}
SELECT load_id, endpoint, page, http_status, reason
FROM fetched JOIN scans USING (load_id, endpoint) WHERE page BETWEEN first_page AND end_page
QUALIFY load_id = max(load_id) OVER (PARTITION BY endpoint, page) AND reason IS NOT NULL"""

_LOADED_AS_SHOP = ", ".join(
    f"shop_{table} AS (SELECT id, {', '.join(fields)} FROM loaded WHERE endpoint = '{table}')"
    for table, fields in _FIELDS.items()
)

LOAD_AND_REPORT = f"""
WITH {SCANS}, {loaded("read_records", onto_stored=True)}
SELECT * FROM (
    WITH {_LOADED_AS_SHOP}
    SELECT 'load_stats' AS report,
           CAST(list_position({[*_FIELDS, "total"]}, table_name) AS INT) AS rank,
           table_name AS label, row_count AS quantity, CAST(NULL AS DECIMAL(20, 2)) AS amount
    FROM ({LOAD_STATS})
    UNION ALL SELECT 'top_products', rank, sku, total_sales, total_revenue
    FROM ({reports.TOP_PRODUCTS})
    UNION ALL SELECT 'category_sales', rank, category, total_category_sales, total_category_revenue
    FROM ({reports.CATEGORY_SALES})
    UNION ALL SELECT 'supply_performance', rank, sku, units_sold, total_cost
    FROM ({reports.SUPPLY_PERFORMANCE}))"""

PRODUCT_ANALYSIS = f"""
WITH {SALES_CTES},
unreadable AS (
    SELECT sku FROM sales WHERE order_total IS NOT NULL AND amount IS NULL
    UNION ALL
    SELECT sku FROM costed SEMI JOIN sales USING (sku)
    WHERE cost IS NOT NULL AND supply_cost IS NULL),
analysis AS (
    SELECT 'top_products' AS report, rank, sku AS label, total_sales AS units,
           total_revenue AS revenue
    FROM ({reports.TOP_PRODUCTS})
    UNION ALL SELECT 'best_seller', 1, sku, total_sales, total_revenue FROM ({reports.BEST_SELLER})
    UNION ALL SELECT 'category_sales', rank, category, total_category_sales, total_category_revenue
    FROM ({reports.CATEGORY_SALES}))
SELECT 'lenient' AS mode, * FROM analysis
UNION ALL SELECT 'strict', * FROM analysis WHERE NOT EXISTS (FROM unreadable)
UNION ALL SELECT 'strict', 'sku_counts', *, NULL FROM ({reports.SKU_COUNTS})
WHERE EXISTS (FROM unreadable)"""

_REFUNDS = f"""
    SELECT *, TRY_CAST({text_field("refund_no")} AS BIGINT) AS refund_no FROM records
    WHERE endpoint = 'refunds' AND json_type(record, '$.refund_no') IN ('BIGINT', 'UBIGINT')"""

INGEST_ADDED_ENDPOINT = f"""
WITH {RECORDS}
SELECT refund_no, load_id, {typed_fields("order_id", "refunded_at", "amount", "approved")}
FROM ({_latest_per_key_sql(_REFUNDS, "refund_no")}) WHERE refund_no IS NOT NULL"""

_LATEST_ORDERS = _latest_per_key_sql(
    f"SELECT *, {text_field('id')} AS id FROM records WHERE endpoint = 'orders' AND id IS NOT NULL"
)

FLATTEN_STRUCTS = f"""
WITH {RECORDS}
SELECT id, load_id, {text_field("payment.method")} AS payment__method,
       {text_field("payment.card.brand")} AS payment__card__brand,
       {boolean_field("payment.card.contactless")} AS payment__card__contactless
FROM ({_LATEST_ORDERS})"""

SPLIT_CHILD_TABLES = f"""
WITH {RECORDS},
lists AS (SELECT id, json_extract(record, '$.discounts[*]') AS list FROM ({_LATEST_ORDERS})),
elements AS (SELECT id, unnest(range(len(list))) AS nth, unnest(list) AS element FROM lists)
SELECT id AS parent_id, CAST(nth AS INT) AS list_index, {text_field("code", "element")} AS code,
       {text_field("amount", "element")} AS amount
FROM elements"""

DAILY_TAKINGS = f"""
WITH {RECORDS},
orders AS (
    SELECT id, record, {typed_fields(*_FIELDS["orders"], "tip")},
           {text_field("payment.method")} AS payment_method
    FROM ({_LATEST_ORDERS})),
granted AS (
    SELECT id, {total(parse_money_sql(text_field("amount", "element")))} AS discount
    FROM (SELECT id, unnest(json_extract(record, '$.discounts[*]')) AS element FROM orders)
    WHERE json_type(element) = 'OBJECT' GROUP BY id)
SELECT store_id, order_date, payment_method, count(*) AS order_count, {total("amount")} AS revenue,
       {total(parse_money_sql("tip"))} AS tips, {total("discount")} AS discounts,
       count(discount) AS discounted_orders
FROM ({priced_orders_sql("orders")}) LEFT JOIN granted USING (id) GROUP BY ALL"""

HISTORIC_SUPPLY_COSTS = f"""
WITH {RECORDS}, {loaded("records", onto_stored=True)},
sold AS (
    SELECT i.sku, o.ordered_at, o.order_month, count(*) AS units
    FROM loaded i JOIN ({priced_orders_sql("loaded")}) o ON i.order_id = o.id
    WHERE i.endpoint = 'items' AND o.endpoint = 'orders'
      AND i.sku IS NOT NULL AND o.ordered_at IS NOT NULL
    GROUP BY ALL),
versions AS (
    SELECT id, sku, {parse_money_sql("cost")} AS cost, fetched_at AS known_at,
           row_number() OVER (ORDER BY load_id NULLS FIRST, page, pos) AS nth
    FROM (
        SELECT load_id, page, pos, fetched_at, {typed_fields("id", "sku", "cost")}
        FROM records JOIN fetched USING (load_id, endpoint, page) WHERE endpoint = 'supplies'
        UNION ALL BY NAME SELECT *, TIMESTAMPTZ '-infinity' AS fetched_at FROM shop_supplies)
    WHERE id IS NOT NULL),
periods AS (
    SELECT *, (SELECT min(known_at) FROM versions w WHERE w.id = v.id AND w.nth > v.nth) AS ended_at
    FROM versions v),
costed AS (
    SELECT sku, ordered_at, order_month, units, sum(cost) FILTER (ended_at IS NULL) AS unit_now,
           sum(cost) FILTER (known_at <= ordered_at AND (ended_at > ordered_at) IS NOT FALSE)
               AS unit_then
    FROM sold LEFT JOIN periods USING (sku) GROUP BY ALL)
SELECT sku, order_month, CAST(sum(units) AS BIGINT) AS units,
       {total("units * unit_then")} AS cost_then, {total("units * unit_now")} AS cost_now,
       CAST(cost_now - cost_then AS DECIMAL(20, 2)) AS cost_change
FROM costed GROUP BY sku, order_month"""

INSPECT_DATASET = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, name AS column_name, cid + 1 AS position,
               lower(replace(split_part(type, ' ', 1), 'VARCHAR', 'string')) AS data_type,
               (SELECT count(*) FROM shop_{table}) AS row_count
        FROM pragma_table_info('shop_{table}')""" for table in _FIELDS
)

EVOLVE_SCHEMA = f"""
WITH {RECORDS},
incoming AS (
    SELECT id, {typed_fields(*_FIELDS["orders"], "channel", "table_no")},
           TRY_CAST({text_field("tip")} AS DOUBLE) AS tip, {typed_fields("note")}
    FROM ({_LATEST_ORDERS}))
SELECT * FROM incoming UNION ALL BY NAME SELECT * FROM shop_orders ANTI JOIN incoming USING (id)"""

REFUND_RATES = f"""
WITH refunds AS (
    SELECT order_id AS id, bool_or(approved) AS is_refunded,
           sum({parse_money_sql("amount")}) FILTER (approved) AS paid,
           sum({parse_money_sql("amount")}) FILTER (approved IS NULL) AS undecided
    FROM ({INGEST_ADDED_ENDPOINT}) GROUP BY order_id),
by_store AS (
    SELECT store_id, count(*) AS order_count, count(*) FILTER (is_refunded) AS refunded_orders,
           {total("amount")} AS revenue, {total("paid")} AS refunded,
           {total("undecided")} AS pending
    FROM ({priced_orders_sql(f"({EVOLVE_SCHEMA})")}) LEFT JOIN refunds USING (id) GROUP BY store_id)
SELECT *, CAST(revenue - refunded AS DECIMAL(20, 2)) AS net_revenue,
       {ratio_sql("100 * refunded", "revenue")} AS refunded_pct
FROM by_store"""

_SUPPLY_VERSIONS = f"""
    SELECT load_id, page, pos, {typed_fields("id", *_FIELDS["supplies"])} FROM records
    WHERE endpoint = 'supplies' AND id IS NOT NULL AND sku IS NOT NULL
    UNION ALL BY NAME SELECT * FROM shop_supplies"""

MERGE_COMPOSITE_KEY = f"""
WITH {RECORDS}
SELECT id, sku, name, cost, perishable, load_id FROM ({_latest_per_key_sql(_SUPPLY_VERSIONS, "id, sku")})"""

PAGES_TO_FEED = f"""
WITH {RECORDS}
SELECT row_number() OVER (ORDER BY load_id, page, pos) - 1 AS seq, load_id AS run_id, fetched_at,
       {typed_fields("id", *_FIELDS["orders"])}
FROM records JOIN fetched USING (load_id, endpoint, page) WHERE endpoint = 'orders'
QUALIFY json_type(record) = 'OBJECT'"""

ENFORCE_PRIMARY_KEY = """
SELECT *, CASE WHEN id IS NULL THEN 'rejected'
               WHEN seq = max(seq) OVER (PARTITION BY run_id, id) THEN 'kept'
               ELSE 'superseded' END AS outcome
FROM (SELECT DISTINCT seq, run_id, id, order_id, sku FROM item_feed)"""

MERGE_UPSERT = upsert_sql("shop_orders", "order_feed")

ORDERS_AS_OF = upsert_sql(
    "shop_orders",
    "(FROM order_feed WHERE fetched_at < TIMESTAMPTZ '2025-01-16 00:00:00+00')",
)

LOAD_CHANGE_SUMMARY = f"""
WITH received AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY run_id, id) AS won
    FROM (SELECT DISTINCT * FROM order_feed)),
states AS (
    SELECT seq, to_json(row({_ORDER_VALUES})) AS state,
           lag(state) OVER (PARTITION BY id ORDER BY run_id NULLS FIRST) AS prior
    FROM (FROM received WHERE won AND id IS NOT NULL UNION ALL BY NAME FROM shop_orders))
SELECT run_id, count(*) AS received, count(*) FILTER (id IS NULL) AS rejected,
       count(id) FILTER (NOT won) AS superseded, count(state) FILTER (prior IS NULL) AS inserted,
       count(*) FILTER (state <> prior) AS updated, count(*) FILTER (state = prior) AS unchanged
FROM received LEFT JOIN states USING (seq) GROUP BY run_id"""

ORDER_HISTORY = f"""
WITH starts AS (
    SELECT *, to_json(row({_ORDER_VALUES})) AS state
    FROM (SELECT DISTINCT * FROM order_feed WHERE id IS NOT NULL UNION ALL BY NAME FROM shop_orders)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT id, CAST(row_number() OVER life AS INT) AS version, {_ORDER_VALUES},
       fetched_at AS valid_from, lead(fetched_at) OVER life AS valid_to,
       lead(id) OVER life IS NULL AS is_current
FROM starts WINDOW life AS (PARTITION BY id ORDER BY seq NULLS FIRST)"""

REVENUE_RESTATEMENTS = f"""
WITH restated AS ({MERGE_UPSERT}),
sides AS (
    SELECT true AS old, * FROM ({priced_orders_sql("shop_orders")})
    UNION ALL BY NAME SELECT false AS old, * FROM ({priced_orders_sql("restated")})),
months AS (
    SELECT store_id, order_month, count(*) FILTER (old) AS orders_before,
           count(*) FILTER (NOT old) AS orders_after,
           {total("if(old, amount, NULL)")} AS revenue_before,
           {total("if(old, NULL, amount)")} AS revenue_after
    FROM sides WHERE order_date < DATE '2025-01-01' GROUP BY store_id, order_month)
SELECT *, CAST(revenue_after - revenue_before AS DECIMAL(20, 2)) AS revenue_change
FROM months WHERE orders_before <> orders_after OR revenue_before <> revenue_after"""

INCREMENTAL_SKU_SALES = f"""
WITH final_orders AS ({MERGE_UPSERT}), final_items AS ({upsert_sql("shop_items", "item_feed")})
SELECT sku, count(*) AS total_sales, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_revenue
FROM final_items i JOIN ({priced_orders_sql("final_orders")}) o ON i.order_id = o.id GROUP BY sku"""

JOIN_ITEMS_ORDERS = f"""
WITH {SALES_CTES}
SELECT item_id, order_id, sku, substr(sku, 1, 3) AS category, customer_id, store_id, ordered_at,
       order_month, amount AS order_amount
FROM sales"""

ADHOC_SQL = """
SELECT s.id AS store_id, s.name AS store_name, count(*) AS units,
       count(DISTINCT c.id) AS customers
FROM shop_items i
JOIN shop_orders o ON i.order_id = o.id
JOIN shop_customers c ON o.customer_id = c.id
JOIN shop_stores s ON o.store_id = s.id
WHERE EXISTS (FROM shop_supplies u WHERE u.sku = i.sku AND u.perishable)
GROUP BY s.id, s.name"""
