-- uses: typed_records
SELECT line_id, file_name, order_id,
       CASE WHEN order_id IS NULL THEN 'NULL_KEY'
            WHEN count(*) OVER (PARTITION BY file_name, order_id) > 1 THEN 'DUPLICATE_KEY'
            WHEN bad_number THEN 'BAD_NUMBER'
            WHEN bad_time THEN 'BAD_TIME'
            WHEN customer_id IS NULL OR product_id IS NULL OR quantity IS NULL THEN 'MISSING_VALUE'
            WHEN order_status NOT IN ('completed', 'shipped', 'processing', 'cancelled') THEN 'BAD_STATUS'
            WHEN total_amount < 0 THEN 'NEGATIVE_AMOUNT' END AS reason
FROM typed_records
WHERE in_order_file
QUALIFY reason IS NOT NULL
