-- Each product's last catalog record.
SELECT product_id, trim(category, ' ') AS category, round(price, 2)::DECIMAL(12, 2) AS price, active
FROM product_catalog
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_no DESC) = 1
