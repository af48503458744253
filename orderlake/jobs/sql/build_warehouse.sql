-- uses: fct_orders, mart_daily_sales, mart_inventory_health
WITH checked (model, row_count, failed_checks) AS (
    SELECT 'stg_orders', count(*),
           (count(order_id) > count(DISTINCT order_id))::INTEGER
           + (count(order_id) < count(*))::INTEGER + (count(customer_id) < count(*))::INTEGER
           + (count(product_id) < count(*))::INTEGER + (count(quantity) < count(*))::INTEGER
           + (count(*) FILTER (order_status NOT IN ('completed', 'shipped', 'processing', 'cancelled'))
              > 0)::INTEGER
    FROM stg_orders
    UNION ALL
    SELECT 'stg_customers', count(*),
           (count(customer_id) > count(DISTINCT customer_id))::INTEGER
           + (count(customer_id) < count(*))::INTEGER + (count(email) < count(*))::INTEGER
    FROM stg_customers
    UNION ALL
    SELECT 'stg_products', count(*),
           (count(product_id) > count(DISTINCT product_id))::INTEGER
           + (count(product_id) < count(*))::INTEGER
    FROM stg_products
    UNION ALL
    SELECT 'stg_inventory', count(*),
           (count(product_id) < count(*))::INTEGER + (count(warehouse) < count(*))::INTEGER
    FROM stg_inventory
    UNION ALL SELECT 'dim_customers', count(*), 0 FROM stg_customers
    UNION ALL SELECT 'dim_products', count(*), 0 FROM stg_products
    UNION ALL
    SELECT 'fct_orders', count(*), (count(*) FILTER (total_amount < 0) > 0)::INTEGER FROM fct_orders
    UNION ALL SELECT 'mart_daily_sales', count(*), 0 FROM mart_daily_sales
    UNION ALL SELECT 'mart_inventory_health', count(*), 0 FROM mart_inventory_health
), blocked AS (
    SELECT unnest(descendants) AS model
    FROM checked JOIN (VALUES
        ('stg_orders', ['fct_orders', 'mart_daily_sales']),
        ('stg_customers', ['dim_customers', 'fct_orders', 'mart_daily_sales']),
        ('stg_products', ['dim_products', 'fct_orders', 'mart_daily_sales', 'mart_inventory_health']),
        ('stg_inventory', ['mart_inventory_health']),
        ('fct_orders', ['mart_daily_sales'])) lineage (model, descendants) USING (model)
    WHERE failed_checks > 0
)
SELECT model,
       if(model IN (SELECT model FROM blocked), 'SKIPPED', 'BUILT') AS status,
       if(model NOT IN (SELECT model FROM blocked), row_count, NULL) AS row_count,
       if(model NOT IN (SELECT model FROM blocked), failed_checks, NULL) AS failed_checks
FROM checked
