-- Each delivered row's ten order fields exactly as written, with empty text as null.
SELECT line_id, file_name,
       to_json([order_id::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR, nullif(quantity, ''),
                nullif(unit_price, ''), nullif(discount_pct, ''), nullif(total_amount, ''),
                nullif(status, ''), nullif(order_date, ''), nullif(updated_at, '')]) AS record
FROM landing_orders
