"""DuckDB SQL reference queries that define the expected report results."""

from tillworks.functions.duckdb_sql import SALES_CTES, ratio_sql, total, to_utc_sql

PRODUCTS = f"""{SALES_CTES},
sku_totals AS (
    SELECT sku, count(*) AS total_sales, count(DISTINCT customer_id) AS unique_customers,
           count(DISTINCT store_id) AS stores_sold_in,
           CAST(sum(amount) AS DECIMAL(20, 2)) AS total_revenue
    FROM sales GROUP BY sku),
profits AS (
    SELECT *, coalesce(supply_name, sku) AS product,
           CAST(total_revenue - total_sales * coalesce(supply_cost, 0) AS DECIMAL(20, 2))
               AS gross_profit
    FROM sku_totals LEFT JOIN costed USING (sku)),
products AS (
    SELECT *, {ratio_sql("total_revenue", "total_sales")} AS avg_revenue_per_sale,
           {ratio_sql("100 * gross_profit", "total_revenue")} AS gross_margin_pct,
           CAST(row_number() OVER (ORDER BY total_sales DESC, sku NULLS LAST, supply_id) AS INT)
               AS rank
    FROM profits),
categories AS (
    SELECT substr(sku, 1, 3) AS category, count(DISTINCT sku) AS unique_products,
           count(*) AS total_category_sales,
           CAST(sum(amount) AS DECIMAL(20, 2)) AS total_category_revenue
    FROM sales GROUP BY category),
usage AS (
    SELECT supply_id, supply_name, sku, supply_cost AS unit_cost, perishable,
           CASE WHEN perishable THEN 'Yes' ELSE 'No' END AS perishable_label,
           coalesce(total_sales, 0) AS units_sold,
           coalesce(unique_customers, 0) AS customers_reached,
           CAST(coalesce(total_sales, 0) * supply_cost AS DECIMAL(20, 2)) AS total_cost
    FROM costed LEFT JOIN sku_totals USING (sku))"""

_CUSTOMERS = f"""{SALES_CTES},
patterns AS (
    SELECT c.id AS customer_id, count(o.id) AS order_count, {total("amount")} AS spend,
           {ratio_sql("sum(amount)", "count(amount)")} AS avg_order,
           min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at,
           {ratio_sql("max(order_date) - min(order_date)", "count(ordered_at) - 1")} AS mean_gap_days
    FROM shop_customers c LEFT JOIN priced o ON o.customer_id = c.id GROUP BY c.id),
dated AS (
    FROM priced WHERE ordered_at IS NOT NULL AND customer_id IN (SELECT id FROM shop_customers))"""


def _pair_overlap_sql(membership_sql: str) -> str:
    return f"""
members AS (SELECT DISTINCT * FROM ({membership_sql}) WHERE grp IS NOT NULL AND sku IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY sku) AS size FROM members),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, a.size AS size_a, b.size AS size_b, count(*) AS shared
    FROM sized a JOIN sized b ON a.grp = b.grp AND a.sku < b.sku GROUP BY ALL)"""


_BASKETS = _pair_overlap_sql("SELECT order_id AS grp, sku FROM shop_items")

TOP_PRODUCTS = f"""
WITH {PRODUCTS}
SELECT rank, product, sku, total_sales, unique_customers, stores_sold_in, total_revenue,
       avg_revenue_per_sale, supply_cost, gross_profit, gross_margin_pct
FROM products WHERE rank <= 20"""

BEST_SELLER = f"""
WITH {PRODUCTS}
SELECT coalesce(nullif(product, ''), 'SKU: ' || sku, 'Unknown') AS product, sku, total_sales,
       unique_customers, stores_sold_in, total_revenue, avg_revenue_per_sale,
       CASE WHEN supply_cost <> 0 THEN supply_cost END AS supply_cost,
       CASE WHEN supply_cost <> 0 THEN gross_profit END AS gross_profit,
       CASE WHEN supply_cost <> 0 THEN gross_margin_pct END AS gross_margin_pct
FROM products WHERE rank = 1"""

CATEGORY_SALES = f"""
WITH {PRODUCTS}
SELECT CAST(row_number() OVER (ORDER BY total_category_sales DESC, category NULLS LAST) AS INT)
           AS rank, *
FROM categories"""

SKU_COUNTS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sku NULLS LAST) AS INT) AS rank, sku,
       count(*) AS count
FROM shop_items GROUP BY sku QUALIFY rank <= 10"""

PRODUCT_PROFITABILITY = f"""
WITH {PRODUCTS}
SELECT sku, supply_id, coalesce(nullif(product, ''), 'Unknown') AS product, total_sales,
       unique_customers, coalesce(total_revenue, 0.00) AS total_revenue,
       coalesce(supply_cost, 0.00) AS supply_cost, coalesce(gross_profit, 0.00) AS gross_profit,
       coalesce(gross_margin_pct, 0.00) AS gross_margin_pct
FROM products"""

SKU_ABC_CLASSES = f"""
WITH {SALES_CTES},
ranked AS (
    SELECT sku, count(*) AS units, row_number() OVER best AS rank,
           CAST(sum(count(*)) OVER best AS BIGINT) AS cumulative_units,
           sum(count(*)) OVER () AS sold
    FROM sales WHERE sku IS NOT NULL GROUP BY sku WINDOW best AS (ORDER BY count(*) DESC, sku))
SELECT * EXCLUDE (sold),
       CASE WHEN cumulative_units - units < 0.80 * sold THEN 'A'
            WHEN cumulative_units - units < 0.95 * sold THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

ALLOCATED_SKU_MARGIN = f"""
WITH {SALES_CTES},
placed AS (
    SELECT sku, sign(amount) AS sign, CAST(abs(amount) * 100 AS BIGINT) AS cents,
           count(*) OVER (PARTITION BY order_id) AS size,
           row_number() OVER (PARTITION BY order_id ORDER BY item_id) AS nth
    FROM sales WHERE amount IS NOT NULL),
earned AS (
    SELECT sku, count(*) AS units,
           CAST(sum(sign * (cents // size + CAST(nth <= cents % size AS INT)) * 0.01)
                AS DECIMAL(20, 2)) AS revenue,
           (SELECT {total("supply_cost")} FROM costed WHERE costed.sku = placed.sku) AS unit_cost
    FROM placed GROUP BY sku)
SELECT *, CAST(revenue - units * unit_cost AS DECIMAL(20, 2)) AS profit,
       {ratio_sql("100 * (revenue - units * unit_cost)", "revenue")} AS margin_pct
FROM earned"""

TOP_PRODUCTS_BY_STORE = f"""
WITH {SALES_CTES},
ranked AS (
    SELECT store_id, order_month,
           CAST(row_number() OVER (PARTITION BY store_id, order_month ORDER BY count(*) DESC, sku)
                AS INT) AS rank,
           sku, count(*) AS units
    FROM sales WHERE sku IS NOT NULL AND store_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY store_id, order_month, sku)
SELECT this.*, prior.rank AS previous_rank
FROM ranked this LEFT JOIN ranked prior ON prior.store_id = this.store_id AND prior.sku = this.sku
     AND prior.order_month + INTERVAL 1 MONTH = this.order_month
WHERE this.rank <= 5"""

SALES_CUBE = f"""
WITH {SALES_CTES}
SELECT CAST(grouping(store_id, category, order_month) AS INT) AS rolled_up, store_id, category,
       order_month, count(*) AS units, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, substr(sku, 1, 3) AS category FROM sales)
GROUP BY CUBE (store_id, category, order_month) HAVING count(*) > 0"""

SUPPLY_PERFORMANCE = f"""
WITH {PRODUCTS}
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, sku NULLS LAST, supply_id) AS INT) AS rank,
       * EXCLUDE (supply_id)
FROM usage QUALIFY rank <= 15"""

PERISHABLE_COMPARISON = f"""
WITH {PRODUCTS}
SELECT perishable, count(*) AS supply_count, count(DISTINCT sku) AS sku_count,
       CAST(sum(units_sold) AS BIGINT) AS units_used, {total("total_cost")} AS total_cost
FROM usage GROUP BY perishable"""

SUPPLY_UTILIZATION = f"""
WITH {PRODUCTS}
SELECT supply_id, supply_name, sku, units_sold,
       {ratio_sql("100 * units_sold", "SELECT count(*) FROM sales")} AS utilization_pct
FROM usage"""

SUPPLY_WEEKLY_USAGE = f"""
WITH {SALES_CTES},
sold AS (
    SELECT sku, CAST(date_trunc('week', order_date) AS DATE) AS week, count(*) AS units
    FROM sales GROUP BY ALL),
weeks AS (
    SELECT *, DATE '2024-01-01' + CAST(7 * unnest(range(52)) AS INT) AS week FROM costed),
used AS (
    SELECT supply_id, sku, perishable, week, coalesce(units, 0) AS n
    FROM weeks LEFT JOIN sold USING (sku, week))
SELECT supply_id, sku, perishable, CAST(sum(n) AS BIGINT) AS units,
       CAST(count(*) FILTER (n > 0) AS INT) AS active_weeks, avg(n) AS mean_units,
       stddev_pop(n) AS stddev_units, max(n) AS peak_units,
       first(week ORDER BY n DESC, week) FILTER (n > 0) AS peak_week
FROM used GROUP BY supply_id, sku, perishable"""

STORE_PERFORMANCE = f"""
WITH {SALES_CTES}
SELECT s.id AS store_id, s.name AS store_name, count(o.id) AS order_count,
       {total("amount")} AS revenue,
       CAST(rank() OVER (ORDER BY {total("amount")} DESC) AS INT) AS revenue_rank
FROM shop_stores s LEFT JOIN priced o ON o.store_id = s.id GROUP BY s.id, s.name"""

STORE_MONTHLY_PROFIT = f"""
WITH {SALES_CTES},
order_costs AS (
    SELECT order_id AS id, sum(supply_cost) AS cost
    FROM sales JOIN costed USING (sku) GROUP BY ALL),
rates AS (
    SELECT id AS store_id,
           CASE WHEN regexp_full_match(tax_rate, ' *([0-9]+[.]?[0-9]*|[.][0-9]+) *')
                THEN CAST(tax_rate AS DECIMAL(12, 8)) END AS rate
    FROM shop_stores),
months AS (
    SELECT store_id, order_month, rate, count(*) AS order_count, {total("amount")} AS revenue,
           {total("cost")} AS supply_cost
    FROM priced JOIN rates USING (store_id) LEFT JOIN order_costs USING (id)
    WHERE ordered_at IS NOT NULL GROUP BY store_id, order_month, rate),
taxed AS (SELECT *, {ratio_sql("revenue * rate", "1.0 + rate", places=10)} AS tax
          FROM (SELECT * REPLACE (CAST(rate AS DECIMAL(24, 8)) AS rate) FROM months))
SELECT store_id, order_month, order_count, revenue, tax, supply_cost,
       CAST(revenue - tax - supply_cost AS DECIMAL(20, 2)) AS profit
FROM taxed"""

STORE_DAILY_TREND = f"""
WITH {SALES_CTES},
days AS (
    SELECT store_id, order_date, count(*) AS order_count, {total("amount")} AS revenue
    FROM priced WHERE ordered_at IS NOT NULL GROUP BY store_id, order_date)
SELECT d.*,
       {total("CASE WHEN d.order_date - e.order_date < 7 THEN e.revenue END")} AS revenue_7d,
       {total("e.revenue")} AS revenue_to_date,
       CAST(d.revenue - {total("CASE WHEN d.order_date - e.order_date = 7 THEN e.revenue END")}
            AS DECIMAL(20, 2)) AS week_change
FROM days d
JOIN days e ON d.store_id IS NOT DISTINCT FROM e.store_id AND e.order_date <= d.order_date
GROUP BY d.store_id, d.order_date, d.order_count, d.revenue"""

SAME_STORE_GROWTH = f"""
WITH {SALES_CTES},
monthly AS (
    SELECT store_id, order_month, count(*) AS taken, sum(amount) AS amount
    FROM priced GROUP BY store_id, order_month),
compared AS (
    SELECT m.order_month, count(*) AS stores, CAST(sum(m.taken) AS BIGINT) AS orders,
           CAST(sum(b.taken) AS BIGINT) AS orders_before,
           {total("m.amount")} AS revenue, {total("b.amount")} AS revenue_before
    FROM monthly m
    JOIN monthly b ON b.store_id = m.store_id AND b.order_month + INTERVAL 1 YEAR = m.order_month
    JOIN shop_stores s ON s.id = m.store_id AND {to_utc_sql("s.opened_at")} <= b.order_month
    GROUP BY m.order_month)
SELECT *, {ratio_sql("100 * (revenue - revenue_before)", "abs(revenue_before)")} AS growth_pct
FROM compared"""

STORE_PEAK_HOURS = f"""
WITH slots AS (SELECT id AS store_id, unnest(range(168)) AS slot FROM shop_stores),
placed AS (
    SELECT id, store_id, (isodow({to_utc_sql("ordered_at")}) - 1) * 24 + hour({to_utc_sql("ordered_at")}) AS slot
    FROM shop_orders),
counted AS (
    SELECT store_id, slot, count(id) AS n, sum(count(id)) OVER (PARTITION BY store_id) AS week
    FROM slots LEFT JOIN placed USING (store_id, slot) GROUP BY store_id, slot)
SELECT store_id, CAST(slot // 24 + 1 AS INT) AS weekday, CAST(slot % 24 AS INT) AS hour_of_day,
       n AS order_count, {ratio_sql("100 * n", "week")} AS share_pct,
       CAST(rank() OVER (PARTITION BY store_id ORDER BY n DESC) AS INT) AS slot_rank
FROM counted"""

CUSTOMER_PATTERNS = f"WITH {_CUSTOMERS} SELECT * FROM patterns"

CUSTOMER_SEGMENTS = f"""
WITH {_CUSTOMERS},
compared AS (
    SELECT *, count(*) FILTER (order_count > 0) OVER () AS active, sum(spend) OVER () AS all_spend,
           sum(order_count) OVER () AS all_orders
    FROM patterns)
SELECT customer_id, order_count, spend,
       CASE WHEN order_count = 0 THEN 'inactive'
            ELSE if(spend * active >= all_spend, 'high_', 'low_')
                 || if(order_count * active >= all_orders, 'frequent', 'occasional') END AS segment
FROM compared"""

CUSTOMER_RFM = f"""
WITH {_CUSTOMERS},
summary AS (
    SELECT customer_id, CAST(max(max(order_date)) OVER () - max(order_date) AS INT) AS recency_days,
           count(*) AS order_count, {total("amount")} AS spend, count(*) OVER () AS n
    FROM dated GROUP BY customer_id)
SELECT * EXCLUDE (n),
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INT) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS INT) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n AS INT) AS m_score
FROM summary"""

COHORT_RETENTION = f"""
WITH {_CUSTOMERS},
cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM dated GROUP BY customer_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INT) AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       {ratio_sql("100 * count(DISTINCT customer_id)", "cohort_size")} AS retention_pct,
       {total("amount")} AS revenue
FROM dated JOIN cohorts USING (customer_id) GROUP BY cohort_month, month_offset, cohort_size"""

SKU_REPURCHASE = f"""
WITH {SALES_CTES},
purchases AS (
    SELECT DISTINCT sku, customer_id, order_date FROM sales
    WHERE sku IS NOT NULL AND customer_id IS NOT NULL AND ordered_at IS NOT NULL),
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY sku, customer_id ORDER BY order_date)
               AS gap
    FROM purchases)
SELECT sku, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       median(gap) AS median_gap_days
FROM gaps GROUP BY sku"""

BASKET_PAIRS = f"""
WITH {_BASKETS}
SELECT sku_a, sku_b, shared AS baskets, shared / size_a AS confidence_ab,
       shared / size_b AS confidence_ba,
       shared * (SELECT count(DISTINCT grp) FROM members) / (size_a * size_b) AS lift
FROM pairs WHERE shared >= 3"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_BASKETS},
everything AS (SELECT count(DISTINCT grp) AS n FROM members),
needed AS (SELECT greatest(5, (n + 999) // 1000) FROM everything),
occurrences(grp, skus) AS (
    SELECT grp, [sku] FROM sized WHERE size >= (FROM needed)
    UNION ALL
    SELECT o.grp, list_append(o.skus, m.sku)
    FROM occurrences o JOIN members m ON m.grp = o.grp AND m.sku > o.skus[-1]
    QUALIFY count(*) OVER (PARTITION BY o.skus, m.sku) >= (FROM needed))
SELECT skus, CAST(len(skus) AS INT) AS set_size, count(*) AS baskets,
       count(*) / (FROM everything) AS support
FROM occurrences GROUP BY skus"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_BASKETS},
links AS (
    SELECT unnest([sku_a, sku_b]) AS sku, unnest([sku_b, sku_a]) AS other
    FROM pairs WHERE shared >= 3 AND 10 * shared >= size_a + size_b - shared),
reached(sku, origin) AS (
    SELECT sku, sku FROM members
    UNION
    SELECT other, origin FROM reached JOIN links USING (sku) WHERE origin < other)
SELECT sku, min(origin) AS group_sku, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY sku"""

SIMILAR_PRODUCTS = f"""
WITH {SALES_CTES}, {_pair_overlap_sql("SELECT customer_id AS grp, sku FROM sales")}
SELECT sku_a, sku_b, shared AS shared_buyers, shared / (size_a + size_b - shared) AS similarity
FROM pairs WHERE least(size_a, size_b) >= 5 AND 5 * shared >= 2 * (size_a + size_b - shared)"""
