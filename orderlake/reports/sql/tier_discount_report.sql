-- uses: fct_orders
SELECT membership_tier, discount_pct, count(*) AS order_rows,
       count(*) FILTER (order_status = 'cancelled') AS cancelled_rows,
       avg((order_status = 'cancelled')::INTEGER) AS cancel_rate,
       coalesce(sum(gross) FILTER (counts), 0)::DECIMAL(23, 2) AS gross_revenue,
       coalesce(sum(total_amount) FILTER (counts), 0)::DECIMAL(23, 2) AS net_revenue,
       (gross_revenue - net_revenue)::DECIMAL(23, 2) AS discount_cost
FROM (SELECT *, quantity * unit_price::DECIMAL(24, 2) AS gross,
             order_status != 'cancelled' AND gross + total_amount IS NOT NULL AS counts
      FROM fct_orders)
GROUP BY membership_tier, discount_pct
