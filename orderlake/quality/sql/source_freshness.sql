WITH texts AS (
    SELECT 'customers' AS source_name, NULL AS warehouse, created_at AS written FROM crm_customers
    UNION ALL
    SELECT 'inventory', trim(warehouse, ' '), last_updated FROM inventory_feed
), times AS (
    SELECT source_name, warehouse,
           try_cast(regexp_replace(regexp_extract(trim(written, ' '),
               '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$'),
               '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS seen_at
    FROM texts
    UNION ALL
    SELECT 'orders', NULL, updated_at FROM order_history
)
SELECT source_name, warehouse, count(*) AS row_count, count(*) - count(seen_at) AS undated_rows,
       count(*) FILTER (seen_at < TIMESTAMP '2026-07-31') AS old_rows,
       max(seen_at) AS newest_at,
       newest_at IS NULL OR newest_at < TIMESTAMP '2026-07-31' AS is_stale
FROM times
GROUP BY source_name, warehouse
