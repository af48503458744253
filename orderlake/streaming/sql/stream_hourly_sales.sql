-- uses: stg_orders, current_products
SELECT date_trunc('hour', order_date) AS hour_start, category, count(*) AS placed_orders,
       count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (order_status != 'cancelled') AS sold_orders,
       coalesce(sum(quantity) FILTER (order_status != 'cancelled'), 0)::BIGINT AS units_sold,
       coalesce(sum(total_amount) FILTER (order_status != 'cancelled'), 0)::DECIMAL(23, 2) AS revenue
FROM stg_orders LEFT JOIN current_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY hour_start, category
