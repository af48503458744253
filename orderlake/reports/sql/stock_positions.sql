-- uses: stg_inventory
SELECT product_id, warehouse, greatest(min(quantity_on_hand), 0) AS stock,
       1 + max(reorder_level::BIGINT) FILTER (reorder_level >= 0) AS target
FROM stg_inventory
WHERE COLUMNS('product_id|warehouse|quantity_on_hand') IS NOT NULL
GROUP BY product_id, warehouse
