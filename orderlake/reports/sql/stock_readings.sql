SELECT product_id, trim(warehouse, ' ') AS warehouse, snapshot_date, min(quantity_on_hand) AS quantity
FROM inventory_archive
WHERE COLUMNS('product_id|warehouse|quantity_on_hand') IS NOT NULL
GROUP BY ALL
