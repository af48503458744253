-- Every delivered record, typed. Invalid text gives null and sets a flag.
WITH trimmed AS (
    SELECT line_id,
           nullif(trim(COLUMNS('quantity|unit_price|discount_pct|total_amount|order_date|updated_at'), ' '), '')
    FROM landing_orders
), matched AS (
    SELECT line_id,
           nullif(regexp_extract(COLUMNS('quantity|unit_price|discount_pct|total_amount'),
               '^[+-]?\d+(\.\d+)?$'), ''),
           nullif(regexp_replace(regexp_extract(COLUMNS('order_date|updated_at'),
               '^\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?$'),
               '(Z|[+-]\d\d:\d\d)$', ''), '')
    FROM trimmed
), typed AS (
    SELECT line_id,
           try_cast(round_even(try_cast(quantity AS DECIMAL(30, 10)), 0) AS INTEGER) AS quantity,
           try_cast(unit_price AS DECIMAL(12, 2)) AS unit_price,
           try_cast(discount_pct AS DECIMAL(5, 2)) AS discount_pct,
           try_cast(total_amount AS DECIMAL(12, 2)) AS total_amount,
           try_cast(order_date AS TIMESTAMP) AS order_date,
           try_cast(updated_at AS TIMESTAMP) AS updated_at
    FROM matched
)
SELECT line_id, file_name, order_id, customer_id, product_id,
       v.quantity, v.unit_price, v.discount_pct, v.total_amount,
       nullif(status, '') AS status,
       v.order_date, v.updated_at,
       lower(trim(nullif(status, ''), ' ')) AS order_status,
       starts_with(file_name, 'orders_') AND ends_with(file_name, '.csv') AS in_order_file,
       (t.quantity IS NULL) != (v.quantity IS NULL)
           OR (t.unit_price IS NULL) != (v.unit_price IS NULL)
           OR (t.discount_pct IS NULL) != (v.discount_pct IS NULL)
           OR (t.total_amount IS NULL) != (v.total_amount IS NULL) AS bad_number,
       (t.order_date IS NULL) != (v.order_date IS NULL)
           OR (t.updated_at IS NULL) != (v.updated_at IS NULL) AS bad_time
FROM landing_orders
JOIN trimmed t USING (line_id)
JOIN typed v USING (line_id)
