-- uses: arrivals, later_customers, stg_products
SELECT order_id, content.*, c.state AS customer_state, membership_tier, product_name, category
FROM arrivals
LEFT JOIN later_customers c USING (customer_id)
LEFT JOIN stg_products USING (product_id)
WHERE replaced_at IS NULL
