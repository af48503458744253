-- uses: stock_positions, stg_orders, current_products
WITH daily AS (
    SELECT product_id, sum(quantity)::DOUBLE AS units
    FROM stg_orders
    WHERE order_status != 'cancelled' AND quantity > 0
      AND order_date >= DATE '2026-08-01' - 56 AND order_date < DATE '2026-08-01'
    GROUP BY product_id, order_date::DATE
), demand AS (
    SELECT product_id, sum(units) / 56 AS mean,
           greatest(sum(units * units) / 56 - mean * mean, 0) AS variance
    FROM daily GROUP BY product_id
), held AS (
    SELECT product_id, sum(stock) AS stock FROM stock_positions GROUP BY product_id
)
SELECT product_id, coalesce(stock, 0)::BIGINT AS stock_units, mean AS daily_demand,
       ceil(mean * 7 + 1.645 * sqrt(variance * 7))::BIGINT AS reorder_point,
       ceil(mean * 14 + 1.645 * sqrt(variance * 14))::BIGINT - stock_units AS order_units
FROM demand JOIN current_products USING (product_id) LEFT JOIN held USING (product_id)
WHERE active AND stock_units <= reorder_point AND order_units > 0
