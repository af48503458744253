-- uses: arrivals, catalog_price_history
SELECT order_id, product_id, order_date::DATE AS order_day, quantity, unit_price,
       product_price AS catalog_price,
       (quantity * (unit_price - product_price))::DECIMAL(23, 2) AS overcharge
FROM arrivals JOIN catalog_price_history USING (product_id)
WHERE step > 0 AND replaced_at IS NULL
  AND order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
  AND unit_price != product_price
