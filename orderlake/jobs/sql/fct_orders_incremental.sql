-- uses: merged_versions, stg_customers, stg_products
SELECT order_id, content.*, c.state AS customer_state, membership_tier, product_name, category
FROM merged_versions
LEFT JOIN stg_customers c USING (customer_id)
LEFT JOIN stg_products USING (product_id)
