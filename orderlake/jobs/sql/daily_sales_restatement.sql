-- uses: fct_orders, fct_orders_incremental
WITH marts AS (
    SELECT side, order_date::DATE AS sales_date, category, customer_state,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers,
           sum(quantity) AS units,
           sum(total_amount)::DECIMAL(23, 2) AS revenue,
           (abs(revenue * 200)::BIGINT + count(total_amount)) // (2 * count(total_amount)) AS mean
    FROM (SELECT *, 'old' AS side FROM fct_orders
          UNION ALL SELECT *, 'new' FROM fct_orders_incremental)
    WHERE order_status != 'cancelled'
    GROUP BY side, sales_date, category, customer_state
)
SELECT sales_date, category, customer_state,
       CASE WHEN count(*) = 2 THEN 'CHANGED' WHEN min(side) = 'new' THEN 'ADDED' ELSE 'REMOVED' END
           AS change,
       max(orders) FILTER (side = 'old') AS old_orders,
       max(orders) FILTER (side = 'new') AS new_orders,
       max(customers) FILTER (side = 'old') AS old_customers,
       max(customers) FILTER (side = 'new') AS new_customers,
       max(revenue) FILTER (side = 'old') AS old_revenue,
       max(revenue) FILTER (side = 'new') AS new_revenue
FROM marts
GROUP BY sales_date, category, customer_state
HAVING count(DISTINCT (orders, customers, units, revenue, mean)) = count(*)
