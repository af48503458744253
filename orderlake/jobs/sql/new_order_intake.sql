-- uses: price_orders
WITH batches AS (
    SELECT batch_date, count(*) AS request_count,
           count(*) FILTER (NOT known_product) AS unknown_requests,
           sum(total_amount)::DECIMAL(23, 2) AS amount
    FROM price_orders JOIN order_requests USING (request_id)
    GROUP BY batch_date
), written AS (
    SELECT batch_date, amount,
           (SELECT coalesce(max(order_id), 0) FROM order_history)
               + (sum(request_count) OVER (ORDER BY batch_date))::BIGINT AS last_order_id
    FROM batches
    WHERE unknown_requests = 0
)
SELECT batch_date, if(unknown_requests = 0, 'WRITTEN', 'REFUSED') AS status,
       request_count, unknown_requests,
       last_order_id - request_count + 1 AS first_order_id, last_order_id, written.amount
FROM batches LEFT JOIN written USING (batch_date)
