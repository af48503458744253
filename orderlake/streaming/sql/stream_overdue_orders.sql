-- uses: typed_records
SELECT order_id, processing_at,
       min(updated_at) FILTER (order_status IN ('shipped', 'completed', 'cancelled')
                               AND updated_at >= processing_at) AS left_at,
       CASE WHEN left_at > processing_at + INTERVAL 48 HOURS THEN 'LATE'
            WHEN left_at IS NULL AND processing_at + INTERVAL 48 HOURS < '2026-08-14' THEN 'OPEN'
       END AS finding
FROM (SELECT *, min(updated_at) FILTER (order_status = 'processing') OVER (PARTITION BY order_id)
                    AS processing_at
      FROM typed_records WHERE in_order_file AND order_id IS NOT NULL)
GROUP BY order_id, processing_at
HAVING finding IS NOT NULL
