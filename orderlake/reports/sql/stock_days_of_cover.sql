-- uses: stock_positions, stg_orders
SELECT product_id, coalesce(stock, 0)::BIGINT AS stock_units, coalesce(sold, 0)::BIGINT AS recent_units,
       28 * stock_units / nullif(recent_units, 0) AS days_of_cover,
       stock_units > 0 AND recent_units = 0 AS is_idle
FROM (SELECT product_id, sum(stock) AS stock FROM stock_positions GROUP BY product_id)
FULL JOIN (SELECT product_id, sum(quantity) AS sold FROM stg_orders
           WHERE order_status != 'cancelled' AND product_id IS NOT NULL AND quantity > 0
             AND order_date >= '2026-07-04' AND order_date < '2026-08-01'
           GROUP BY product_id) USING (product_id)
