SELECT request_id, batch_date,
       (SELECT coalesce(max(order_id), 0) FROM order_history)
           + row_number() OVER (ORDER BY batch_date, request_id) AS order_id
FROM order_requests
