-- uses: stg_customers, later_customers
WITH orders AS (
    SELECT *, coalesce(updated_at >= max(updated_at) OVER () - INTERVAL 48 HOURS, false) AS refreshed
    FROM order_history
), customers AS (
    SELECT *, false AS refreshed FROM stg_customers
    UNION ALL BY NAME
    SELECT *, true AS refreshed FROM later_customers
)
SELECT order_id, o.customer_id, updated_at, state AS customer_state, membership_tier, o.refreshed
FROM orders o
LEFT JOIN customers USING (customer_id, refreshed)
LEFT JOIN product_catalog USING (product_id)
