-- uses: fct_orders_incremental
SELECT order_date::DATE AS order_day,
       count(*) FILTER (is_raw) AS raw_rows,
       count(*) FILTER (NOT is_raw) AS fact_rows,
       coalesce(sum(total_amount) FILTER (is_raw AND order_status != 'cancelled'), 0)::DECIMAL(23, 2)
           AS raw_revenue,
       coalesce(sum(total_amount) FILTER (NOT is_raw AND order_status != 'cancelled'), 0)::DECIMAL(23, 2)
           AS mart_revenue,
       (raw_revenue - mart_revenue)::DECIMAL(23, 2) AS revenue_gap,
       revenue_gap = 0 AND raw_rows = fact_rows AS balanced
FROM (SELECT *, true AS is_raw FROM arrivals WHERE replaced_at IS NULL
      UNION ALL BY NAME SELECT *, false AS is_raw FROM fct_orders_incremental)
GROUP BY order_day
