-- uses: build_warehouse, quality_report, fct_orders, fact_full_refresh, mart_inventory_health
WITH first_fact AS (
    SELECT (SELECT status = 'BUILT' FROM build_warehouse WHERE model = 'fct_orders') AS was_built,
           coalesce(max(updated_at) - INTERVAL 48 HOURS, TIMESTAMP '1900-01-01') AS cutoff
    FROM order_history
), merged AS (
    SELECT f.* FROM fact_full_refresh f, first_fact WHERE NOT was_built OR updated_at >= cutoff
), fact AS (
    SELECT * FROM merged
    UNION ALL
    SELECT f.* FROM fct_orders f, first_fact
    WHERE was_built AND order_id NOT IN (SELECT order_id FROM merged)
), failed_views AS (
    SELECT DISTINCT model FROM quality_report WHERE status = 'ERROR' AND model != 'fct_orders'
), failed AS (
    SELECT model FROM failed_views
    UNION
    SELECT 'fct_orders' FROM fact
    WHERE total_amount < 0
      AND NOT EXISTS (SELECT * FROM failed_views WHERE model != 'stg_inventory')
), gold (model, upstream, fresh_rows) AS (
    SELECT 'dim_customers', ['stg_customers'], count(*) FROM crm_customers_next
    UNION ALL
    SELECT 'dim_products', ['stg_products'], count(*) FROM product_catalog
    UNION ALL
    SELECT 'fct_orders', ['stg_customers', 'stg_orders', 'stg_products'], count(*) FROM fact
    UNION ALL
    SELECT 'mart_daily_sales', ['fct_orders', 'stg_customers', 'stg_orders', 'stg_products'],
           count(DISTINCT (order_date::DATE, category, customer_state))
    FROM fact WHERE order_status != 'cancelled'
    UNION ALL
    SELECT 'mart_inventory_health', ['stg_inventory', 'stg_products'], count(*)
    FROM mart_inventory_health
), blocked AS (
    SELECT gold.model, string_agg(failed.model, ',' ORDER BY failed.model) AS blocked_by
    FROM gold JOIN failed ON list_contains(upstream, failed.model)
    GROUP BY gold.model
)
SELECT model, if(blocked_by IS NULL, 'BUILT', 'SKIPPED') AS status, blocked_by,
       if(blocked_by IS NULL, fresh_rows, earlier.row_count) AS row_count
FROM gold JOIN build_warehouse earlier USING (model) LEFT JOIN blocked USING (model)
