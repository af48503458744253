-- uses: sales
-- The mean is rounded in whole cents, because DuckDB divides decimals as doubles.
SELECT sales_date, category, customer_state,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS units_sold,
       sum(total_amount)::DECIMAL(23, 2) AS revenue,
       (sign(revenue) * ((abs(revenue * 200)::BIGINT + count(total_amount))
           // (2 * count(total_amount))) * 0.01)::DECIMAL(23, 2) AS average_order_value
FROM sales
GROUP BY sales_date, category, customer_state
