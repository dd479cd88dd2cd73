"""DuckDB SQL versions of the change file queries on the landed tables, as an independent check."""

_CHANGES_CTE = """
WITH changes AS (
    SELECT DISTINCT customer_id, coalesce(op = 'D', false) AS is_deleted,
           if(is_deleted, NULL, email) AS email,
           if(is_deleted, NULL, make_timestamp(epoch_us(updated_at))) AS updated_at,
           make_timestamp(epoch_us(dms_timestamp)) AS dms_timestamp, change_seq
    FROM cdc_rows
    WHERE schema_name = 'public' AND table_name = 'customers'
      AND coalesce(op, 'I') IN ('I', 'U', 'D')
)
"""
_IS_LATEST = "row_number() OVER (PARTITION BY customer_id ORDER BY dms_timestamp DESC, change_seq DESC) = 1"

CDC_STREAM_APPLY = f"{_CHANGES_CTE} SELECT * FROM changes QUALIFY {_IS_LATEST}"

CDC_REPLICA_LOAD = (
    f"SELECT * EXCLUDE is_deleted FROM ({CDC_STREAM_APPLY}) WHERE NOT is_deleted"
)

CDC_REPLICA_VALIDATION = f"""{_CHANGES_CTE}, replica AS (
    SELECT * FROM changes
    WHERE dms_timestamp <= TIMESTAMP '2025-04-15'
    QUALIFY {_IS_LATEST} AND NOT is_deleted
)
SELECT customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'missing_in_replica'
            WHEN s.customer_id IS NULL THEN 'extra_in_replica'
            WHEN s.email = r.email AND epoch_us(s.updated_at) = epoch_us(r.updated_at) THEN 'match'
            ELSE 'different' END AS status,
       if(status = 'different' AND s.email IS DISTINCT FROM r.email, ['email'], []) || if(
           status = 'different' AND epoch_us(s.updated_at) IS DISTINCT FROM epoch_us(r.updated_at),
           ['updated_at'],
           []
       ) AS differing_columns,
       s.email AS source_email, r.email AS replica_email
FROM source_snapshot s FULL JOIN replica r USING (customer_id)
"""

CDC_CUSTOMER_HISTORY = f"""{_CHANGES_CTE}, turns AS (
    SELECT * FROM changes
    WINDOW log AS (PARTITION BY customer_id ORDER BY dms_timestamp, change_seq)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER log
        OR email IS DISTINCT FROM lag(email) OVER log
)
SELECT customer_id, count(*) FILTER (NOT is_deleted) OVER log AS version, email,
       dms_timestamp AS valid_from, lead(dms_timestamp) OVER log AS valid_to,
       valid_to IS NULL AS is_current
FROM turns
WINDOW log AS (PARTITION BY customer_id ORDER BY dms_timestamp, change_seq)
QUALIFY NOT is_deleted
"""

CDC_INCREMENTAL_EXTRACT = f"""{_CHANGES_CTE}, days AS (
    SELECT *, dms_timestamp::DATE AS extract_date,
           count(*) OVER (PARTITION BY customer_id, extract_date) AS change_count
    FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, extract_date ORDER BY dms_timestamp DESC, change_seq DESC
    ) = 1
), compared AS (
    SELECT *,
           NOT lag(is_deleted, 1, true) OVER (PARTITION BY customer_id ORDER BY extract_date)
               AS existed
    FROM days
)
SELECT extract_date, customer_id,
       CASE WHEN is_deleted THEN 'delete' WHEN existed THEN 'update' ELSE 'insert' END AS net_op,
       email, updated_at, change_count
FROM compared
WHERE existed OR NOT is_deleted
"""
