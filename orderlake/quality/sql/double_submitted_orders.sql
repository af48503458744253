SELECT order_id, lag(order_id) OVER purchases AS previous_order_id, customer_id, product_id,
       ((epoch_us(order_date) - lag(epoch_us(order_date)) OVER purchases) // 1000000)::INTEGER
           AS gap_seconds
FROM order_history
WHERE COLUMNS('customer_id|product_id|quantity|order_date') IS NOT NULL
WINDOW purchases AS (PARTITION BY customer_id, product_id, quantity ORDER BY order_date, order_id)
QUALIFY order_date <= lag(order_date) OVER purchases + INTERVAL 60 SECONDS
