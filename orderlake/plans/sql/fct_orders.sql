-- uses: stg_orders, stg_customers, stg_products
SELECT o.*, c.state AS customer_state, c.membership_tier, p.product_name, p.category
FROM stg_orders o
LEFT JOIN stg_customers c USING (customer_id)
LEFT JOIN stg_products p USING (product_id)
