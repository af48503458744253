-- uses: merged_versions
-- History rows at or after the cutoff are merged back, so they cannot drift.
SELECT order_id, if(r.step IS NULL, 'VANISHED', 'DIFFERENT') AS drift,
       f.order_status AS fact_status, f.total_amount AS fact_amount, f.updated_at AS fact_updated_at,
       r.order_status AS raw_status, r.total_amount AS raw_amount
FROM merged_versions f LEFT JOIN (SELECT * FROM arrivals WHERE step = 0) r USING (order_id)
WHERE r.content IS DISTINCT FROM f.content
  AND (r.updated_at >= (SELECT coalesce(max(updated_at) - INTERVAL 48 HOURS, TIMESTAMP '1900-01-01')
                        FROM merged_versions)) IS NOT TRUE
