-- uses: typed_records, delivered_records
SELECT file_name, count(*) AS row_count, count(*) - count(order_id) AS null_keys,
       count(*) FILTER (order_status NOT IN ('completed', 'shipped', 'processing', 'cancelled'))
           AS unknown_statuses,
       count(*) FILTER (is_repeat) AS repeated_rows
FROM typed_records
JOIN (SELECT line_id, row_number() OVER (PARTITION BY record ORDER BY file_name, line_id) > 1 AS is_repeat
      FROM delivered_records) USING (line_id)
GROUP BY file_name
