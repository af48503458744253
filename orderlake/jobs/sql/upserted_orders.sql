-- uses: arrivals
SELECT order_id, customer_id, product_id, quantity, unit_price, discount_pct, total_amount, status,
       order_date, updated_at, file_name AS source_file
FROM arrivals
WHERE replaced_at IS NULL
