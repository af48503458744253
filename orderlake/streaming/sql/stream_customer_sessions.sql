-- uses: stg_orders
WITH paused AS (
    SELECT *, order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                  + INTERVAL 30 MINUTES AS follows_pause
    FROM stg_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end,
       count(*) AS order_count,
       coalesce(sum(total_amount) FILTER (order_status != 'cancelled'), 0)::DECIMAL(23, 2) AS revenue
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY order_date)
                    AS pauses
      FROM paused)
GROUP BY customer_id, pauses
