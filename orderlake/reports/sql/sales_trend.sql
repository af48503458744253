-- uses: sales
WITH calendar AS (
    SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM sales
), series AS (
    SELECT category, sales_date, coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS revenue
    FROM (SELECT * FROM sales WHERE sales_date IS NOT NULL
          UNION ALL BY NAME
          SELECT * FROM calendar, (SELECT DISTINCT category FROM sales WHERE sales_date IS NOT NULL))
    GROUP BY category, sales_date
)
SELECT *,
       (sum(revenue) OVER (PARTITION BY category ORDER BY sales_date
           RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(23, 2) AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY category, date_trunc('month', sales_date)
           ORDER BY sales_date))::DECIMAL(23, 2) AS revenue_mtd,
       (revenue - lag(revenue, 7) OVER (PARTITION BY category ORDER BY sales_date))::DECIMAL(23, 2)
           AS week_change
FROM series
