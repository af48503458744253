-- uses: stg_inventory, stg_products
SELECT i.product_id, product_name, category, warehouse, quantity_on_hand, reorder_level,
       CASE WHEN quantity_on_hand = 0 THEN 'OUT_OF_STOCK'
            WHEN quantity_on_hand <= reorder_level THEN 'LOW_STOCK'
            ELSE 'HEALTHY' END AS inventory_status
FROM stg_inventory i
LEFT JOIN stg_products USING (product_id)
