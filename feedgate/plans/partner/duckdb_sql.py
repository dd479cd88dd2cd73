"""DuckDB SQL versions of the partner queries over the landed tables, used as an independent check.

DuckDB's JSON parser is more lenient than the agreed format, so the event queries have no SQL.
"""

from feedgate.functions.duckdb_sql import (
    FULL_EMAIL_PATTERN,
    NUMBER_PATTERN,
    is_timestamp,
    trim_whitespace,
)

_VALIDATION_CTE = f"""
WITH texts AS (
    SELECT delivery_id, line_number,
           {trim_whitespace("concat(COLUMNS(* EXCLUDE (delivery_id, line_number)), '')")}
    FROM partner_customers
), verdicts AS (
    SELECT *,
           line_number > min(line_number) OVER (PARTITION BY delivery_id, customer_id) AS is_repeat,
           flatten([
               if(customer_id = '', ['MISSING_CUSTOMER_ID'], []),
               if(customer_id <> '' AND is_repeat, ['DUPLICATE_CUSTOMER_ID'], []),
               if(regexp_full_match(email, '{FULL_EMAIL_PATTERN}'), [], ['INVALID_EMAIL']),
               if(country_code IN ('DK', 'SE', 'NO', 'DE', 'GB', 'FR', 'NL', 'IT'),
                  [], ['INVALID_COUNTRY_CODE']),
               if(lower(status) IN ('active', 'inactive'), [], ['INVALID_STATUS']),
               if(lower(marketing_consent) IN ('true', 'false'), [], ['INVALID_MARKETING_CONSENT']),
               if({is_timestamp("signup_timestamp")}, [], ['INVALID_SIGNUP_TIMESTAMP']),
               if(regexp_full_match(lifetime_value, '{NUMBER_PATTERN}'),
                  if(TRY_CAST(lifetime_value AS DOUBLE) < 0, ['NEGATIVE_LIFETIME_VALUE'], []),
                  ['INVALID_LIFETIME_VALUE'])
           ]) AS error_codes,
           len(error_codes) = 0 AS accepted
    FROM texts
)
"""

PARTNER_CUSTOMER_VALIDATION = f"""{_VALIDATION_CTE}
SELECT delivery_id, line_number, nullif(customer_id, '') AS customer_id,
       nullif(lower(email), '') AS email, error_codes, accepted
FROM verdicts
"""

CUSTOMER_COUNTRY_SUMMARY = f"""{_VALIDATION_CTE}, totals AS (
    SELECT delivery_id, country_code, count(*) AS customer_count,
           sum(TRY_CAST(lifetime_value AS DECIMAL(38, 10))) AS total
    FROM verdicts
    WHERE accepted
    GROUP BY ALL
)
SELECT delivery_id, country_code, customer_count,
       ((floor(total * 200)::HUGEINT // customer_count + 1) // 2 * 0.01)::DECIMAL(28, 2)
           AS average_lifetime_value,
       round(total, 2)::DECIMAL(28, 2) AS total_lifetime_value
FROM totals
"""

DELIVERY_FRESHNESS = """
WITH timed AS (
    SELECT *, epoch_us(TIMESTAMP '2025-05-20') AS now,
           coalesce(epoch_us(arrived_at) <= now, false) AS has_arrived,
           if(has_arrived, epoch_us(arrived_at), now) - epoch_us(due_at) AS delay
    FROM partner_deliveries
)
SELECT delivery_id, partner_id,
       if(has_arrived, if(delay > 0, 'late', 'on_time'), if(delay > 0, 'missing', 'pending'))
           AS status,
       greatest(delay, 0) // 1000000 AS lateness_seconds, delay > 0 AS alert
FROM timed
"""
