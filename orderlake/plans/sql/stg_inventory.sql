SELECT product_id,
       trim(warehouse, ' ') AS warehouse,
       round_even(quantity_on_hand, 0)::INTEGER AS quantity_on_hand,
       reorder_level,
       try_cast(regexp_replace(trim(last_updated, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
           AS last_updated
FROM inventory_feed
