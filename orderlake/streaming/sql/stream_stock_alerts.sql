SELECT product_id, warehouse, snapshot_date,
       lag(inventory_status) OVER (PARTITION BY product_id, warehouse ORDER BY snapshot_date)
           AS previous_status,
       inventory_status
FROM (SELECT product_id, trim(warehouse, ' ') AS warehouse, snapshot_date,
             CASE WHEN bool_or(quantity_on_hand = 0) THEN 'OUT_OF_STOCK'
                  WHEN bool_or(quantity_on_hand <= reorder_level) THEN 'LOW_STOCK'
                  ELSE 'HEALTHY' END AS inventory_status
      FROM inventory_archive WHERE product_id IS NOT NULL AND warehouse IS NOT NULL GROUP BY ALL)
QUALIFY inventory_status != coalesce(previous_status, 'HEALTHY')
