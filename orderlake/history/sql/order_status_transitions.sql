-- uses: order_version_history
WITH steps AS (
    SELECT a.order_id, a.order_status AS from_status, b.order_status AS to_status,
           (epoch_us(b.updated_at) - epoch_us(a.updated_at)) / 3600e6 AS elapsed
    FROM order_version_history a
    JOIN order_version_history b ON a.order_id = b.order_id AND a.version_no + 1 = b.version_no
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS distinct_orders,
       count(*) FILTER (elapsed < 0) AS backdated,
       avg(elapsed) FILTER (elapsed >= 0) AS mean_hours,
       max(elapsed) FILTER (elapsed >= 0) AS max_hours
FROM steps
WHERE from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
