-- uses: sales
WITH dated AS (
    SELECT * FROM sales WHERE sales_date IS NOT NULL AND category IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM dated
), counts AS (
    SELECT category, sales_date, count(DISTINCT order_id) AS total_orders
    FROM (SELECT * FROM calendar, (SELECT DISTINCT category FROM dated))
    LEFT JOIN dated USING (category, sales_date)
    GROUP BY category, sales_date
), usual AS (
    SELECT *, median(total_orders) OVER (PARTITION BY category, dayofweek(sales_date)) AS usual_orders
    FROM counts
)
SELECT *, greatest(1, median(abs(total_orders - usual_orders)) OVER (PARTITION BY category)) AS spread,
       if(total_orders > usual_orders, 'SPIKE', 'DROP') AS direction
FROM usual
QUALIFY abs(total_orders - usual_orders) > 5 * spread
