-- uses: fact_full_refresh, stg_inventory
WITH orders AS (SELECT * FROM arrivals WHERE replaced_at IS NULL)
SELECT * FROM (
    SELECT 'stg_orders', 'unique', 'order_id', order_id, NULL::VARCHAR, count(*)
    FROM orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_customers', 'unique', 'customer_id', customer_id, NULL, count(*)
    FROM later_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_products', 'unique', 'product_id', product_id, NULL, count(*)
    FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
    UNION ALL
    SELECT 'stg_orders', 'not_null', 'order_id', order_id, NULL, 1 FROM orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'not_null', 'customer_id', order_id, NULL, 1
    FROM orders WHERE customer_id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'not_null', 'product_id', order_id, NULL, 1
    FROM orders WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'not_null', 'quantity', order_id, NULL, 1 FROM orders WHERE quantity IS NULL
    UNION ALL
    SELECT 'stg_customers', 'not_null', 'customer_id', customer_id, NULL, 1
    FROM later_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'stg_customers', 'not_null', 'email', customer_id, NULL, 1
    FROM later_customers WHERE email IS NULL
    UNION ALL
    SELECT 'stg_products', 'not_null', 'product_id', product_id, NULL, 1
    FROM stg_products WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_inventory', 'not_null', 'product_id', product_id, NULL, 1
    FROM stg_inventory WHERE product_id IS NULL
    UNION ALL
    SELECT 'stg_inventory', 'not_null', 'warehouse', product_id, NULL, 1
    FROM stg_inventory WHERE warehouse IS NULL
    UNION ALL
    SELECT 'stg_orders', 'accepted_values', 'order_status', NULL, order_status, count(*)
    FROM orders WHERE order_status NOT IN ('completed', 'shipped', 'processing', 'cancelled')
    GROUP BY order_status
    UNION ALL
    SELECT 'fct_orders', 'non_negative', 'total_amount', order_id, total_amount::VARCHAR, 1
    FROM fact_full_refresh WHERE total_amount < 0
) violations (model, check_name, column_name, record_id, bad_value, occurrences)
