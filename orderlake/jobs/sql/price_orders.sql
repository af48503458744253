-- uses: current_products
SELECT request_id, r.product_id, quantity, discount_pct,
       p.product_id IS NOT NULL AS known_product,
       price AS unit_price,
       round(quantity * price::DECIMAL(24, 2) * (100 - discount_pct) * 0.01, 2)::DECIMAL(23, 2)
           AS total_amount
FROM order_requests r
LEFT JOIN current_products p ON r.product_id = p.product_id
