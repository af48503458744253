SELECT order_date::DATE AS batch_date, * REPLACE (nullif(status, '') AS status)
FROM order_history
