-- uses: fact_drift_audit
SELECT drift, fact_status, raw_status, count(*) AS orders,
       coalesce(sum(fact_amount), 0)::DECIMAL(23, 2) AS amount_before,
       coalesce(sum(raw_amount), 0)::DECIMAL(23, 2) AS amount_after
FROM fact_drift_audit
GROUP BY drift, fact_status, raw_status
