-- uses: stg_orders, typed_records, validate_order_files
-- Every version of every order: step 0 is the history, then come the loaded files by name.
WITH loaded AS (
    SELECT file_name, row_number() OVER (ORDER BY file_name) AS step
    FROM validate_order_files
    WHERE verdict = 'OK'
      AND file_name NOT IN (SELECT file_name FROM ingestion_control WHERE status = 'SUCCESS')
), versions AS (
    SELECT o.*, h.status, NULL::VARCHAR AS file_name, 0::BIGINT AS step
    FROM stg_orders o JOIN order_history h USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_id, in_order_file, bad_number, bad_time)
    FROM typed_records JOIN loaded USING (file_name)
)
SELECT *,
       lead(step) OVER (PARTITION BY order_id ORDER BY step) AS replaced_at,
       struct_pack(customer_id, product_id, quantity, unit_price, discount_pct, total_amount,
                   order_status, order_date, updated_at) AS content
FROM versions
