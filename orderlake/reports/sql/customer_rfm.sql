-- uses: stg_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (SELECT customer_id, (DATE '2026-08-01' - max(order_date)::DATE)::INTEGER AS recency_days,
             count(*) AS frequency, coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS monetary
      FROM stg_orders
      WHERE order_status != 'cancelled' AND customer_id IS NOT NULL AND order_date < '2026-08-01'
      GROUP BY customer_id)
