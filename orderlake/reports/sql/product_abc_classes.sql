-- uses: stg_orders
SELECT product_id, row_number() OVER ranking AS position, revenue,
       (sum(revenue) OVER ranking)::DECIMAL(23, 2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(total_amount)::DECIMAL(23, 2) AS revenue
      FROM stg_orders WHERE order_status != 'cancelled' AND product_id IS NOT NULL
      GROUP BY product_id HAVING revenue > 0)
WINDOW ranking AS (ORDER BY revenue DESC, product_id)
