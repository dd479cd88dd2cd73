"""DuckDB SQL versions of the warehouse queries over the landed tables, to cross-check results."""

from feedgate.functions.duckdb_sql import as_date, as_money
from feedgate.plans.cdc.duckdb_sql import CDC_CUSTOMER_HISTORY

_CSV_RECORD_PATTERN = "^" + ",".join([r'("(?:[^"]|"")*"|[^",\n][^,\n]*|)'] * 4) + "$"


def _csv_field_sql(position: int) -> str:
    field = f"regexp_extract(line, '{_CSV_RECORD_PATTERN}', {position})"
    return f"""nullif(if({field} LIKE '"%', replace({field}[2:-2], '""', '"'), {field}), '')"""


WAREHOUSE_ORDER_LOAD = f"""
WITH records AS (
    SELECT source_file, regexp_matches(line, '{_CSV_RECORD_PATTERN}') AS is_record,
           {_csv_field_sql(1)} AS order_id, {_csv_field_sql(2)} AS customer_id,
           {_csv_field_sql(3)} AS date_text, {_csv_field_sql(4)} AS amount_text
    FROM warehouse_lines
    WHERE line_number <> 1 AND line <> ''
)
SELECT order_id, customer_id,
       {as_date("date_text")} AS order_date, {as_money("amount_text")} AS amount
FROM records
QUALIFY bool_and(
    is_record AND greatest(strlen(order_id), strlen(customer_id), 0) <= 50
    AND (date_text IS NULL) = (order_date IS NULL) AND (amount_text IS NULL) = (amount IS NULL)
) OVER (PARTITION BY source_file)
"""

WAREHOUSE_CUSTOMER_REVENUE = f"""
SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS lifetime_revenue, count(*) AS order_count
FROM ({WAREHOUSE_ORDER_LOAD})
GROUP BY customer_id
"""

WAREHOUSE_STAR_SCHEMA = f"""
SELECT order_id, o.customer_id, strftime(order_date, '%Y%m%d')::INT AS date_key,
       coalesce(version, 0) AS customer_version, email AS customer_email, amount
FROM ({WAREHOUSE_ORDER_LOAD}) o
LEFT JOIN ({CDC_CUSTOMER_HISTORY}) c
    ON o.customer_id = c.customer_id AND valid_from < order_date + 1
    AND coalesce(valid_to, 'infinity') >= order_date + 1
"""
