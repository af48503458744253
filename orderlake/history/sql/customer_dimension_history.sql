-- uses: stg_customers, later_customers
WITH distinct_rows AS (
    SELECT * EXCLUDE (customer_created_date), DATE '2026-08-01' AS taken FROM stg_customers
    UNION
    SELECT *, DATE '2026-08-14' FROM later_customers
), snapshots AS (
    SELECT customer_id, taken, count(*) > 1 AS is_ambiguous,
           if(count(*) > 1, NULL,
              any_value(COLUMNS('first_name|last_name|email|state|membership_tier'))) AS "\0"
    FROM distinct_rows WHERE customer_id IS NOT NULL
    GROUP BY customer_id, taken
)
SELECT customer_id, min(taken) AS valid_from,
       if(max(taken) = DATE '2026-08-01', DATE '2026-08-14', NULL) AS valid_to,
       first_name, last_name, email, state, membership_tier, is_ambiguous
FROM snapshots
GROUP BY ALL
