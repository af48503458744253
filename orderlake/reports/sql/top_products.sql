-- uses: sales
SELECT sales_month, category,
       (row_number() OVER (shelf ORDER BY revenue DESC, product_id))::INTEGER AS position,
       product_id, revenue, units_sold,
       revenue::DOUBLE / nullif(sum(revenue) OVER shelf, 0) AS revenue_share
FROM (SELECT sales_month, category, product_id,
             coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS revenue,
             coalesce(sum(quantity), 0)::BIGINT AS units_sold
      FROM sales WHERE sales_month IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
WINDOW shelf AS (PARTITION BY sales_month, category)
QUALIFY position <= 10
