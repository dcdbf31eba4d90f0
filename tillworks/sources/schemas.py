"""Schema definitions for the input tables."""

from tillworks.sources.endpoints import SHOP_ENDPOINTS

LOADS = "api_loads"
PAGES = "api_pages"
SHOP_PREFIX = "shop_"

# One row per load; a higher load_id is more recent.
LOAD_SCHEMA = "load_id bigint, started_at timestamp, finished_at timestamp, start_page int, max_pages int"

# One row per API response. If there was no response, the status is null and body holds the error.
PAGE_SCHEMA = "load_id bigint, endpoint string, page int, fetched_at timestamp, http_status int, body string"

# A feed holds decoded records in extraction order; a higher seq or run_id is more recent.
_FEED_BASE_SCHEMA = "seq bigint, run_id bigint, fetched_at timestamp, id string"

INPUT_SCHEMAS = {
    LOADS: LOAD_SCHEMA,
    PAGES: PAGE_SCHEMA,
    "item_feed": f"{_FEED_BASE_SCHEMA}, order_id string, sku string",
    "order_feed": (
        f"{_FEED_BASE_SCHEMA}, customer_id string, store_id string, ordered_at timestamp, order_total string"
    ),
    "shelf_lives": "spec_id bigint, supply_id string, shelf_life_days int",
    "stock_counts": "count_id bigint, store_id string, supply_id string, units int",
    **{SHOP_PREFIX + endpoint.name: endpoint.schema for endpoint in SHOP_ENDPOINTS},
}
