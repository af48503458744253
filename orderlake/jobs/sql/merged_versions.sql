-- uses: arrivals
-- The version of each order that the fact holds after a merge behind every loaded file.
WITH RECURSIVE fact (merges, order_id, step, updated_at) AS (
    SELECT 0, order_id, step, updated_at FROM arrivals WHERE step = 0
    UNION ALL
    SELECT merges, order_id, max(step), arg_max_null(updated_at, step)
    FROM (
        SELECT merges + 1 AS merges, order_id, step, updated_at FROM fact
        UNION ALL
        SELECT m.merges, order_id, step, updated_at
        FROM arrivals a,
             (SELECT max(merges) + 1 AS merges,
                     coalesce(max(updated_at) - INTERVAL 48 HOURS, TIMESTAMP '1900-01-01') AS cutoff
              FROM fact) m
        WHERE step <= m.merges AND coalesce(replaced_at > m.merges, true) AND updated_at >= cutoff
    )
    WHERE merges <= (SELECT max(step) FROM arrivals)
    GROUP BY merges, order_id
)
SELECT a.*
FROM arrivals a JOIN fact USING (order_id, step)
WHERE merges = (SELECT max(step) FROM arrivals)
