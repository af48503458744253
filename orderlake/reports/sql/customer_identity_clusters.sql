-- uses: stg_customers, later_customers
WITH RECURSIVE addresses AS (
    SELECT customer_id, nullif(email, '') AS email FROM stg_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, nullif(email, '') FROM later_customers WHERE customer_id IS NOT NULL
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS hub
    FROM addresses WHERE email IS NOT NULL
), links AS (
    SELECT customer_id, hub AS other FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
