-- uses: stg_orders
WITH compared AS (
    SELECT order_id, total_amount AS stored_amount,
           round(quantity * unit_price::DECIMAL(24, 2) * (100 - discount_pct) * 0.01, 2)::DECIMAL(23, 2)
               AS expected_amount,
           (stored_amount - expected_amount)::DECIMAL(23, 2) AS difference
    FROM stg_orders
)
SELECT order_id,
       CASE WHEN stored_amount IS NULL THEN 'MISSING' WHEN difference > 0.01 THEN 'OVERCHARGED'
            WHEN difference < -0.01 THEN 'UNDERCHARGED' END AS finding,
       stored_amount, expected_amount, difference
FROM compared
WHERE expected_amount IS NOT NULL AND finding IS NOT NULL
