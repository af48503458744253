-- uses: mart_daily_sales
SELECT sales_date, count(*) AS mart_rows, count(DISTINCT category) AS categories,
       sum(total_orders)::BIGINT AS total_orders, sum(units_sold)::BIGINT AS units_sold,
       sum(revenue)::DECIMAL(23, 2) AS revenue
FROM mart_daily_sales
GROUP BY sales_date
