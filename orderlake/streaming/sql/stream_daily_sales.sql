-- uses: stream_order_upsert, stg_customers, stg_products
SELECT order_date::DATE AS sales_date, category, state AS customer_state,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS units_sold,
       sum(total_amount)::DECIMAL(23, 2) AS revenue,
       (sign(revenue) * ((abs(revenue * 200)::BIGINT + count(total_amount))
           // (2 * count(total_amount))) * 0.01)::DECIMAL(23, 2) AS average_order_value
FROM stream_order_upsert
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN stg_products USING (product_id)
WHERE lower(trim(status, ' ')) != 'cancelled'
GROUP BY sales_date, category, customer_state
