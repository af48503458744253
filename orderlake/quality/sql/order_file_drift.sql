-- uses: typed_records
WITH measured AS (
    SELECT file_name, unnest([
        {measure: 'quantity', value: quantity::DOUBLE, edges: [1, 2, 3, 4, 5, 6]::DOUBLE[]},
        {measure: 'discount_pct', value: discount_pct, edges: [0.01, 10, 20, 30]},
        {measure: 'total_amount', value: total_amount, edges: [0.01, 25, 50, 100, 200, 400, 800]},
        {measure: 'days_to_update', value: updated_at::DATE - order_date::DATE,
         edges: [0, 1, 3, 7, 30]},
        {measure: 'status', edges: [1, 2, 3, 4],
         value: if(order_status IS NULL, NULL, coalesce(list_position(
             ['completed', 'shipped', 'processing', 'cancelled'], order_status), 0))}
    ], max_depth := 2)
    FROM typed_records WHERE in_order_file
), counts AS (
    SELECT file_name, measure, count(*) AS n,
           if(value IS NULL, -1, len(list_filter(edges, lambda edge: edge <= value))) AS band
    FROM measured GROUP BY ALL
), compared AS (
    SELECT file_name, measure, band,
           coalesce(sum(n) FILTER (source = file_name), 0) AS own,
           coalesce(sum(n) FILTER (source != file_name), 0) AS others
    FROM (SELECT DISTINCT file_name FROM counts),
         (SELECT file_name AS source, measure, band, n FROM counts)
    GROUP BY file_name, measure, band
), shares AS (
    SELECT *, own / sum(own) OVER file - others / nullif(sum(others) OVER file, 0) AS gap
    FROM compared WINDOW file AS (PARTITION BY file_name, measure)
)
SELECT file_name, measure, sum(own)::BIGINT AS row_count, sum(abs(gap)) / 2 AS distance,
       coalesce(distance > 0.1 + sqrt(count(*) FILTER (own > 0) / row_count) / 2, false)
           AS has_drifted
FROM shares
GROUP BY file_name, measure
