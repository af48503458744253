-- uses: quality_violations
SELECT model, check_name, column_name, count(occurrences) AS failures,
       if(failures = 0, 'PASS', 'ERROR') AS status
FROM (VALUES
    ('stg_orders', 'unique', 'order_id'),
    ('stg_orders', 'not_null', 'order_id'),
    ('stg_orders', 'not_null', 'customer_id'),
    ('stg_orders', 'not_null', 'product_id'),
    ('stg_orders', 'not_null', 'quantity'),
    ('stg_orders', 'accepted_values', 'order_status'),
    ('stg_customers', 'unique', 'customer_id'),
    ('stg_customers', 'not_null', 'customer_id'),
    ('stg_customers', 'not_null', 'email'),
    ('stg_products', 'unique', 'product_id'),
    ('stg_products', 'not_null', 'product_id'),
    ('stg_inventory', 'not_null', 'product_id'),
    ('stg_inventory', 'not_null', 'warehouse'),
    ('fct_orders', 'non_negative', 'total_amount')) checks (model, check_name, column_name)
LEFT JOIN quality_violations USING (model, check_name, column_name)
GROUP BY model, check_name, column_name
