-- uses: arrivals
SELECT order_id, (row_number() OVER versions)::INTEGER AS version_no, file_name AS source_file,
       lead(file_name) OVER versions AS replaced_by_file,
       lead(step) OVER versions IS NULL AS is_current,
       order_status, quantity, total_amount, order_date, updated_at
FROM (SELECT * FROM arrivals
      QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY step))
WINDOW versions AS (PARTITION BY order_id ORDER BY step)
