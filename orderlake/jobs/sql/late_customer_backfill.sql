-- uses: fct_orders, later_customers
WITH known AS (
    SELECT *
    FROM (SELECT DISTINCT customer_id, state, membership_tier FROM later_customers)
    WHERE state IS NOT NULL OR membership_tier IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT DISTINCT order_id, customer_id, known.state AS customer_state, known.membership_tier
FROM fct_orders f JOIN known USING (customer_id)
WHERE f.customer_state IS NULL AND f.membership_tier IS NULL
