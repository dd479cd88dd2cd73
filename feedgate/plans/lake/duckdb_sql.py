"""DuckDB SQL versions of the lake queries over the landed tables, used as an independent check."""

from feedgate.functions.duckdb_sql import as_date, as_money, trim_whitespace

_ORDERS_CTE = f"""
WITH texts AS (
    SELECT *, {trim_whitespace("order_date")} AS date_text, {trim_whitespace("amount")} AS amount_text
    FROM order_feed
), typed AS (
    SELECT source_file, line_number, order_id, customer_id, lower({trim_whitespace("email")}) AS email,
           texts.order_date AS raw_date, texts.amount AS raw_amount, date_text, amount_text,
           {as_date("date_text")} AS order_date,
           {as_money("amount_text")} AS amount,
           row_number() OVER (PARTITION BY order_id ORDER BY source_file, line_number) > 1
               AS is_repeat
    FROM texts
)
"""

ORDERS_LAKE_LOAD = f"""{_ORDERS_CTE}
SELECT order_id, customer_id, email, order_date, amount FROM typed WHERE NOT is_repeat
"""

ORDERS_LAKE_STRICT_LOAD = f"""{_ORDERS_CTE}, marked AS (
    SELECT *,
           min(line_number) FILTER (
               date_text <> '' AND order_date IS NULL OR amount_text <> '' AND amount IS NULL
           ) OVER (PARTITION BY source_file) AS first_bad_line,
           row_number() OVER (PARTITION BY source_file, order_id ORDER BY line_number) AS copy
    FROM typed
)
SELECT source_file, if(first_bad_line IS NULL, 'loaded', 'failed') AS status,
       count(*) AS input_records, first_bad_line,
       count(*) FILTER (copy = 1 AND first_bad_line IS NULL) AS written_records,
       coalesce(sum(amount) FILTER (copy = 1 AND first_bad_line IS NULL), 0)::DECIMAL(28, 2)
           AS written_amount
FROM marked
GROUP BY source_file, first_bad_line
"""

ORDERS_QUARANTINE = f"""{_ORDERS_CTE}
SELECT source_file, line_number,
       if(is_repeat, ['DUPLICATE_ORDER_ID'], [])
           || if(date_text <> '' AND typed.order_date IS NULL, ['INVALID_ORDER_DATE'], [])
           || if(amount_text <> '' AND typed.amount IS NULL, ['INVALID_AMOUNT'], []) AS error_codes,
       order_id, raw_date AS order_date, raw_amount AS amount
FROM typed
WHERE len(error_codes) > 0
"""

ORDERS_DUPLICATE_RESOLUTION = f"""{_ORDERS_CTE}, scoped AS (
    SELECT *, unnest(['file', 'day', 'global']) AS scope,
           unnest([source_file, coalesce(order_date::VARCHAR, ''), '']) AS scope_value
    FROM typed
    WHERE order_id IS NOT NULL
)
SELECT scope, scope_value, order_id, count(*) AS record_count, min(source_file) AS kept_file,
       first(line_number ORDER BY source_file, line_number) AS kept_line,
       count(DISTINCT (customer_id, email, order_date, amount)) > 1 AS conflicting
FROM scoped
GROUP BY ALL
HAVING count(*) > 1
"""

LAKE_DAILY_REVENUE = f"""{_ORDERS_CTE}
SELECT order_date, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM typed
WHERE NOT is_repeat AND order_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
GROUP BY order_date
"""

LAKE_INCREMENTAL_MERGE = f"""{_ORDERS_CTE}
SELECT order_id, customer_id, email, order_date, amount, source_file,
       count(DISTINCT source_file) OVER (PARTITION BY order_id) AS file_count
FROM typed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, line_number) = 1
"""
