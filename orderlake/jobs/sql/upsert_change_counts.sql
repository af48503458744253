-- uses: arrivals
SELECT a.file_name,
       count(*) AS row_count,
       count(*) FILTER (b.step IS NULL) AS inserted,
       count(*) FILTER (a.content IS NOT DISTINCT FROM b.content) AS unchanged,
       row_count - inserted - unchanged AS updated,
       count(*) FILTER (a.updated_at < b.updated_at) AS backdated,
       count(b.step) FILTER (a.order_date::DATE IS DISTINCT FROM b.order_date::DATE) AS moved
FROM arrivals a
LEFT JOIN arrivals b ON a.order_id = b.order_id AND a.step = b.replaced_at
WHERE a.step > 0
GROUP BY a.file_name
