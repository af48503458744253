SELECT order_id, customer_id, product_id, quantity,
       round(unit_price, 2)::DECIMAL(12, 2) AS unit_price,
       discount_pct,
       round(total_amount, 2)::DECIMAL(12, 2) AS total_amount,
       lower(trim(status, ' ')) AS order_status,
       order_date, updated_at
FROM order_history
