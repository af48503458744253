-- uses: stock_readings
SELECT product_id, warehouse, min(snapshot_date) AS first_out_date, max(snapshot_date) AS last_out_date,
       count(*)::INTEGER AS readings, arg_max_null(next_date, snapshot_date) AS ended_date,
       (ended_date - first_out_date)::INTEGER AS days_out
FROM (SELECT *, lead(snapshot_date) OVER dates AS next_date,
             count(*) FILTER (quantity != 0) OVER dates AS run
      FROM stock_readings
      WINDOW dates AS (PARTITION BY product_id, warehouse ORDER BY snapshot_date))
WHERE quantity = 0
GROUP BY product_id, warehouse, run
