-- uses: sales
SELECT category, count(*) AS sale_rows,
       CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_slope(quantity, discount_pct) END AS slope,
       avg(quantity) - slope * avg(discount_pct) AS intercept,
       CASE WHEN slope IS NOT NULL AND count(DISTINCT quantity) > 1
            THEN corr(quantity, discount_pct) ** 2 END AS r_squared
FROM sales
WHERE quantity IS NOT NULL AND discount_pct IS NOT NULL
GROUP BY category
