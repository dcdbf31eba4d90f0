"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from tillworks.functions.duckdb_sql import (
    latest_records_sql,
    upsert_sql,
    priced_orders_sql,
    total,
)
from tillworks.plans.queries_sql import LOADED_ROWS, loaded
from tillworks.sources.queries_sql import RECORDS

_FED_ORDERS = f"fed AS ({latest_records_sql('order_feed')}), fed_orders AS ({priced_orders_sql('fed')})"

STREAM_MERGE = upsert_sql("shop_items", "item_feed")

STREAM_INGEST_PAGES = (
    f"WITH {RECORDS}, {loaded('records', onto_stored=False)} {LOADED_ROWS}"
)

STREAM_FETCH_HEALTH = """
WITH windows AS (
    SELECT endpoint, http_status,
           to_timestamp((floor(epoch(fetched_at) / 900) - unnest(range(4))) * 900) AS window_start
    FROM (SELECT DISTINCT * FROM api_pages)),
counted AS (
    SELECT endpoint, window_start, count(*) AS pages,
           count(*) FILTER (http_status IS NULL) AS timeouts,
           count(*) FILTER (http_status >= 400) AS http_errors
    FROM windows GROUP BY endpoint, window_start)
SELECT *, timeouts + http_errors > pages / 2 AS alert FROM counted"""

STREAM_LATE_ORDERS = """
WITH sightings AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(ordered_at) AS delay
    FROM order_feed ANTI JOIN shop_orders USING (id) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT id, seq, store_id, ordered_at, fetched_at, delay // 1000000 AS delay_seconds
FROM sightings WHERE delay > 86400000000"""

STREAM_SKU_COUNTS = f"SELECT sku, count(*) AS units FROM ({latest_records_sql('item_feed')}) GROUP BY sku"

STREAM_STORE_REVENUE = f"""
WITH {_FED_ORDERS}
SELECT store_id, to_timestamp(floor(epoch(ordered_at) / 3600) * 3600) AS hour_start,
       count(*) AS order_count, {total("amount")} AS revenue
FROM fed_orders WHERE ordered_at IS NOT NULL GROUP BY store_id, hour_start"""

STREAM_CUSTOMER_VISITS = f"""
WITH {_FED_ORDERS},
paused AS (
    SELECT *, epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER in_time) AS pause
    FROM fed_orders WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY ordered_at)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000)
              OVER (PARTITION BY customer_id ORDER BY ordered_at) AS visit
    FROM paused)
SELECT customer_id, min(ordered_at) AS visit_start, max(ordered_at) AS visit_end,
       count(*) AS order_count, {total("amount")} AS spend
FROM numbered GROUP BY customer_id, visit"""

STREAM_ITEMS_ORDERS = f"""
SELECT i.id AS item_id, i.order_id, i.sku, o.id IS NOT NULL AS matched, o.customer_id, o.store_id,
       o.ordered_at, o.order_total
FROM ({latest_records_sql("item_feed")}) i
LEFT JOIN ({upsert_sql("shop_orders", "order_feed")}) o ON i.order_id = o.id"""
