"""DuckDB expressions shared by the ``*_sql`` modules.

Those modules define single-node reference SQL for each query, over views named after the input
tables. Tests compare each query against its reference SQL, which production jobs never run.
"""


def parse_money_sql(expr: str) -> str:
    """Build SQL that parses a currency string as decimal(10,2), or null if it is invalid."""
    cleaned = f"trim(replace(replace({expr}, '$', ''), ',', ''), ' ')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST({cleaned} AS DECIMAL(10, 2)) END"
    )


def ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """Build SQL that divides numbers with up to ``places`` decimals, rounding half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    n, d = (
        f"CAST(({operand}) * {10**places} AS HUGEINT)"
        for operand in (numerator, denominator)
    )
    hundredths = f"sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0))"
    return f"CAST(CAST({hundredths} AS DECIMAL(22, 0)) * 0.01 AS DECIMAL(20, 2))"


def total(amount: str) -> str:
    """Build SQL that sums amounts as decimal(20,2), or 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(20, 2))"


def to_utc_sql(timestamp: str) -> str:
    """Build SQL that converts a timestamp to UTC wall-clock time."""
    return f"make_timestamp(epoch_us({timestamp}))"


def priced_orders_sql(orders: str) -> str:
    """Build a query that adds ``amount``, ``order_date`` and ``order_month`` to the orders."""
    return f"""
    SELECT *, {parse_money_sql("order_total")} AS amount, CAST({to_utc_sql("ordered_at")} AS DATE) AS order_date,
           CAST(date_trunc('month', {to_utc_sql("ordered_at")}) AS DATE) AS order_month
    FROM {orders}"""


def latest_records_sql(feed: str) -> str:
    """Build a query that deduplicates a feed, keeping the latest record per non-null id."""
    return f"""
    SELECT * EXCLUDE (run_id, fetched_at) FROM {feed} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1"""


def upsert_sql(target: str, feed: str) -> str:
    """Build a query that returns the result of upserting a feed into the target table."""
    return f"""
    SELECT * FROM (SELECT * FROM {target} UNION ALL BY NAME ({latest_records_sql(feed)}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1"""


SALES_CTES = f"""
priced AS ({priced_orders_sql("shop_orders")}),
sales AS (
    SELECT i.id AS item_id, i.order_id, i.sku, o.* EXCLUDE (id)
    FROM shop_items i JOIN priced o ON i.order_id = o.id),
costed AS (
    SELECT id AS supply_id, name AS supply_name, sku, cost, perishable,
           {parse_money_sql("cost")} AS supply_cost
    FROM shop_supplies)"""
