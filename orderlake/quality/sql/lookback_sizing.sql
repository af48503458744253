-- uses: arrivals
WITH marked AS (
    SELECT *, max(updated_at) OVER (ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS mark
    FROM arrivals
), judged AS (
    SELECT *, updated_at < mark - to_days(lookback_days) AS missed
    FROM unnest([0, 1, 2, 3, 7, 14, 30]) choices (lookback_days) LEFT JOIN marked ON step > 0
)
SELECT lookback_days,
       count(updated_at) FILTER (missed IS NOT TRUE) AS caught_rows,
       count(*) FILTER (missed) AS missed_rows,
       count(step) - count(updated_at) AS undated_rows,
       coalesce(sum(total_amount) FILTER (missed), 0)::DECIMAL(23, 2) AS missed_amount
FROM judged
GROUP BY lookback_days
