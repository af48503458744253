-- uses: sales
WITH gaps AS (
    SELECT customer_id, max(gap)::INTEGER AS longest_gap_days
    FROM (SELECT customer_id,
                 sales_date - lag(sales_date) OVER (PARTITION BY customer_id ORDER BY sales_date) AS gap
          FROM (SELECT DISTINCT customer_id, sales_date FROM sales))
    GROUP BY customer_id
), favourites AS (
    SELECT customer_id, category AS top_category FROM sales WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY coalesce(sum(total_amount), 0) DESC, category) = 1
), cancellations AS (
    SELECT customer_id, count(DISTINCT order_id) AS cancelled
    FROM fct_orders WHERE order_status = 'cancelled' GROUP BY customer_id
)
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
       coalesce(cancelled, 0) AS cancelled_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS revenue,
       min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date,
       count(DISTINCT sales_date) AS buying_days, longest_gap_days, top_category
FROM sales
LEFT JOIN gaps USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN cancellations USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
