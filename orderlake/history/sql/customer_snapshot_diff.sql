-- uses: stg_customers, later_customers
WITH earlier AS (
    SELECT DISTINCT * EXCLUDE (customer_created_date) FROM stg_customers WHERE customer_id IS NOT NULL
), later AS (
    SELECT DISTINCT * FROM later_customers WHERE customer_id IS NOT NULL
), ambiguous AS (
    SELECT customer_id FROM earlier GROUP BY customer_id HAVING count(*) > 1
    UNION
    SELECT customer_id FROM later GROUP BY customer_id HAVING count(*) > 1
), compared AS (
    SELECT customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'ADDED' WHEN n.customer_id IS NULL THEN 'REMOVED'
                ELSE 'CHANGED' END AS change,
           CASE WHEN change = 'CHANGED' THEN concat_ws(',',
               if(o.first_name IS DISTINCT FROM n.first_name, 'first_name', NULL),
               if(o.last_name IS DISTINCT FROM n.last_name, 'last_name', NULL),
               if(o.email IS DISTINCT FROM n.email, 'email', NULL),
               if(o.state IS DISTINCT FROM n.state, 'state', NULL),
               if(o.membership_tier IS DISTINCT FROM n.membership_tier, 'membership_tier', NULL))
           END AS changed_columns,
           o.state AS old_state, n.state AS new_state,
           o.membership_tier AS old_tier, n.membership_tier AS new_tier
    FROM earlier o FULL JOIN later n USING (customer_id)
)
SELECT * FROM compared ANTI JOIN ambiguous USING (customer_id)
WHERE changed_columns IS DISTINCT FROM ''
UNION ALL BY NAME
SELECT customer_id, 'AMBIGUOUS' AS change FROM ambiguous
