-- uses: merged_versions
SELECT order_id, if(f.step IS NULL, 'MISSING', 'DIFFERENT') AS drift,
       r.order_status AS raw_status, r.total_amount AS raw_amount, r.updated_at AS raw_updated_at,
       f.order_status AS fact_status, f.total_amount AS fact_amount, f.updated_at AS fact_updated_at
FROM arrivals r LEFT JOIN merged_versions f USING (order_id)
WHERE r.replaced_at IS NULL AND r.content IS DISTINCT FROM f.content
