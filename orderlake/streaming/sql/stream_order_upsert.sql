-- uses: typed_records
WITH winners AS (
    SELECT order_id, customer_id, product_id, quantity, unit_price, discount_pct, total_amount, status,
           order_date, updated_at, file_name AS source_file
    FROM typed_records
    WHERE in_order_file AND order_id IS NOT NULL AND NOT bad_number AND NOT bad_time
      AND file_name NOT IN (SELECT file_name FROM ingestion_control WHERE status = 'SUCCESS')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_id DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * REPLACE (round(unit_price, 2)::DECIMAL(12, 2) AS unit_price,
                  round(total_amount, 2)::DECIMAL(12, 2) AS total_amount)
FROM order_history ANTI JOIN winners USING (order_id)
