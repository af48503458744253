-- uses: stg_orders
WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM stg_orders
    WHERE order_status != 'cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS revenue
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
