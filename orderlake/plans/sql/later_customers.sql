-- The later customer extract, cleaned.
SELECT customer_id,
       trim(first_name, ' ') AS first_name,
       trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email,
       upper(trim(state, ' ')) AS state,
       trim(membership_tier, ' ') AS membership_tier
FROM crm_customers_next
