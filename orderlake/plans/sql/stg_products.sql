SELECT product_id,
       trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category,
       round(price, 2)::DECIMAL(12, 2) AS product_price,
       active AS is_active
FROM product_catalog
