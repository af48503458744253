-- uses: typed_records
WITH files AS (
    SELECT file_name, header_line,
           array_to_string(list_filter(
               ['order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'discount_pct',
                'total_amount', 'status', 'order_date', 'updated_at'],
               lambda name: NOT list_contains(string_split(header_line, ','), name)), ',') AS missing
    FROM landing_files
    WHERE starts_with(file_name, 'orders_') AND ends_with(file_name, '.csv')
)
SELECT file_name,
       CASE WHEN header_line IS NULL OR count(line_id) = 0 THEN 'EMPTY'
            WHEN missing != '' THEN 'MISSING_COLUMNS'
            WHEN bool_or(order_id IS NULL) THEN 'NULL_KEY'
            WHEN count(DISTINCT order_id) < count(*) THEN 'DUPLICATE_KEY'
            WHEN bool_or(bad_number OR bad_time) THEN 'BAD_VALUE'
            ELSE 'OK' END AS verdict,
       count(line_id) AS row_count,
       CASE WHEN verdict = 'MISSING_COLUMNS' THEN missing END AS missing_columns
FROM files
LEFT JOIN typed_records USING (file_name)
GROUP BY file_name, header_line, missing
