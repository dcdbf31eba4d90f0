"""DuckDB SQL reference implementations of the raw page queries."""

from tillworks.functions.duckdb_sql import ratio_sql

_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"


def text_field(name: str, record_expr: str = "record") -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"json_extract_string({record_expr}, '$.{name}')"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '{_ISO_TIME}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{_ISO_TIME}(Z|[+-]\d\d:\d\d)') THEN {text}
        END AS TIMESTAMPTZ)"""


def boolean_field(name: str) -> str:
    """Return SQL that extracts a JSON boolean field, yielding null for any other type."""
    is_boolean = f"json_type(record, '$.{name}') = 'BOOLEAN'"
    return f"CASE WHEN {is_boolean} THEN {text_field(name)} = 'true' END"


def typed_fields(*names: str) -> str:
    """Return a SQL select list that converts the given record fields to their column types."""

    def build_field_sql(name: str) -> str:
        if name.endswith("_at"):
            return parse_timestamp(text_field(name))
        return (
            boolean_field(name)
            if name in ("perishable", "approved")
            else text_field(name)
        )

    return ", ".join(f"{build_field_sql(name)} AS {name}" for name in names)


RECORDS = """
parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CAST(json(body) AS VARCHAR) END AS doc
    FROM api_pages),
fetched AS (
    SELECT *,
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status >= 400 THEN 'http_error'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN json_type(doc) = 'ARRAY' OR doc IN ('{}', 'null', 'false', '""')
                  OR TRY_CAST(doc AS DOUBLE) = 0 THEN NULL
             ELSE 'not_array' END AS reason,
        CAST(CASE WHEN reason IS NULL THEN json_array_length(doc) ELSE 0 END AS INT) AS record_count
    FROM parsed),
records AS (
    SELECT load_id, endpoint, page, CAST(unnest(range(record_count)) AS INT) AS pos,
           unnest(json_extract(doc, '$[*]')) AS record
    FROM fetched WHERE record_count > 0)"""

SCANS = f"""{RECORDS},
planned AS (
    SELECT load_id, endpoint, coalesce(start_page, 1) AS first_page,
           coalesce(nullif(max_pages, 0), default_last) AS last_page
    FROM (SELECT *, unnest(['orders', 'customers', 'items', 'supplies', 'stores']) AS endpoint,
                 unnest([100, 50, 100, 20, 5]) AS default_last
          FROM api_loads)),
filled_batches AS (
    SELECT load_id, endpoint, (CAST(page AS BIGINT) - first_page) // 20 AS batch
    FROM planned JOIN fetched USING (load_id, endpoint)
    WHERE record_count > 0 AND page BETWEEN first_page AND last_page
    UNION SELECT load_id, endpoint, -1 FROM planned),
dead_ends AS (
    SELECT * FROM filled_batches
    WINDOW scan AS (PARTITION BY load_id, endpoint ORDER BY batch)
    QUALIFY coalesce(lead(batch) OVER scan - batch, 4) > 3),
scans AS (
    SELECT load_id, endpoint, first_page, last_page,
           CAST(CASE WHEN first_page <= last_page
                THEN least(last_page, first_page + (min(batch) + 4) * 20 - 1)
                END AS INT) AS end_page
    FROM planned JOIN dead_ends USING (load_id, endpoint)
    GROUP BY load_id, endpoint, first_page, last_page),
read_records AS (
    SELECT records.* FROM records JOIN scans USING (load_id, endpoint)
    WHERE page BETWEEN first_page AND end_page)"""

PAGED_SCAN = f"""
WITH {RECORDS}
SELECT load_id, endpoint, page,
       CASE WHEN reason IS NOT NULL THEN 'error' WHEN record_count > 0 THEN 'ok' ELSE 'empty' END
           AS status,
       record_count
FROM fetched"""

PAGED_SCAN_RANGE = f"""
WITH {SCANS},
placed AS (
    SELECT *, page BETWEEN first_page AND last_page AS inside
    FROM planned LEFT JOIN (FROM fetched WHERE record_count > 0) USING (load_id, endpoint))
SELECT load_id, endpoint, first_page, last_page,
       count(*) FILTER (inside) AS data_pages,
       CAST(coalesce(sum(record_count) FILTER (inside), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(record_count) FILTER (NOT inside), 0) AS BIGINT) AS records_outside,
       count(*) FILTER (inside AND page = last_page) > 0 AS limit_reached
FROM placed GROUP BY load_id, endpoint, first_page, last_page"""

PAGED_SCAN_UNTIL_EMPTY = f"""
WITH {SCANS}
SELECT load_id, endpoint, CAST(coalesce((end_page - first_page) // 20 + 1, 0) AS INT) AS batches,
       end_page, coalesce(end_page < last_page, false) AS stopped_early,
       CAST(coalesce(sum(record_count) FILTER (page BETWEEN first_page AND end_page), 0) AS BIGINT)
           AS records,
       CAST(coalesce(sum(record_count) FILTER (page > end_page AND page <= last_page), 0) AS BIGINT)
           AS records_missed
FROM scans LEFT JOIN fetched USING (load_id, endpoint)
GROUP BY load_id, endpoint, first_page, last_page, end_page"""

PAGE_ERROR_ISOLATION = f"""
WITH {RECORDS},
stretches AS (
    SELECT *, page - row_number() OVER (PARTITION BY load_id, endpoint, reason ORDER BY page) AS run
    FROM fetched WHERE reason IS NOT NULL)
SELECT load_id, endpoint, min(page) AS first_page, max(page) AS last_page, reason
FROM stretches GROUP BY load_id, endpoint, reason, run"""

FETCH_FAILURE_CAUSES = rf"""
WITH {RECORDS},
counted AS (SELECT *, count(*) OVER (PARTITION BY endpoint) AS requests FROM fetched)
SELECT endpoint, reason, http_status,
       CASE WHEN NOT regexp_matches(body, '^[ \t\n\r]*\[') THEN body END AS message,
       count(*) AS pages, count(DISTINCT load_id) AS loads, min(fetched_at) AS first_at,
       max(fetched_at) AS last_at, {ratio_sql("100 * count(*)", "requests")} AS share_pct
FROM counted WHERE reason IS NOT NULL GROUP BY endpoint, reason, http_status, message, requests"""

JSON_TO_TABLE = f"""
WITH {RECORDS}
SELECT load_id, page, pos,
       {typed_fields("id", "customer_id", "store_id", "ordered_at", "order_total")}
FROM records WHERE endpoint = 'orders' AND json_type(record) = 'OBJECT'"""

INFER_SCHEMA = f"""
WITH RECURSIVE {RECORDS},
opened(endpoint, load_id, name, value) AS (
    SELECT endpoint, load_id, CAST(NULL AS VARCHAR), record
    FROM records WHERE json_type(record) = 'OBJECT'
    UNION ALL
    SELECT endpoint, load_id, concat_ws('__', name, key), json_extract(value, '$."' || key || '"')
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM opened WHERE json_type(value) = 'OBJECT')),
kinds AS (
    SELECT *, CASE
        WHEN json_type(value) = 'ARRAY' THEN 'list'
        WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
        WHEN {parse_timestamp("json_extract_string(value, '$')")} IS NOT NULL THEN 'timestamp'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) <> 'DOUBLE' AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'bigint'
        ELSE 'double' END AS kind
    FROM opened WHERE json_type(value) NOT IN ('OBJECT', 'NULL'))
SELECT endpoint, name AS column_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(DISTINCT kind) > 1 AS mixed, count(*) AS filled, min(load_id) AS first_load_id
FROM kinds GROUP BY endpoint, name"""
