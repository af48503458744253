-- uses: stock_readings
SELECT order_id, o.product_id, quantity, snapshot_date, stock_units, quantity > stock_units AS is_short
FROM order_history o
ASOF LEFT JOIN (SELECT product_id, snapshot_date, sum(greatest(quantity, 0))::BIGINT AS stock_units
                FROM stock_readings GROUP BY ALL) s
    ON o.product_id = s.product_id AND order_date::DATE > snapshot_date
