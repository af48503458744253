-- uses: stg_orders
SELECT 'order_customer' AS relation, customer_id AS missing_id, count(*) AS child_rows,
       sum(total_amount)::DECIMAL(23, 2) AS amount
FROM stg_orders ANTI JOIN crm_customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'order_product', product_id, count(*), sum(total_amount)::DECIMAL(23, 2)
FROM stg_orders ANTI JOIN product_catalog USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'stock_product', product_id, count(*), NULL
FROM inventory_feed ANTI JOIN product_catalog USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
