-- uses: stock_positions
WITH queued AS (
    SELECT product_id, warehouse, stock > target AS gives, abs(stock - target) AS units,
           sum(abs(stock - target)) OVER (PARTITION BY product_id, stock > target ORDER BY warehouse)
               AS reach
    FROM stock_positions
    WHERE stock != target
)
SELECT * FROM (
    SELECT product_id, g.warehouse AS from_warehouse, t.warehouse AS to_warehouse,
           (least(g.reach, t.reach) - greatest(g.reach - g.units, t.reach - t.units))::BIGINT AS units
    FROM queued g JOIN queued t USING (product_id)
    WHERE g.gives AND NOT t.gives)
WHERE units > 0
