-- uses: stock_positions, current_products
SELECT warehouse, category, count(*) AS positions, count(*) FILTER (stock = 0) AS empty_positions,
       count(*) - count(price) AS unpriced_positions, sum(stock)::BIGINT AS stock_units,
       coalesce(sum(stock * price), 0)::DECIMAL(23, 2) AS stock_value,
       coalesce(sum(stock * price) FILTER (NOT active), 0)::DECIMAL(23, 2) AS inactive_value
FROM stock_positions LEFT JOIN current_products USING (product_id)
GROUP BY warehouse, category
