-- uses: landed_gold
SELECT customer_id, c.item ->> 'full_name' AS name, round(c.measure)::bigint AS credit_score,
       round(try_cast(c.item ->> '$.compliance.aml_risk_score' AS decimal(38, 9)), 1)::double
           AS aml_score,
       c.item ->> '$.compliance.pep_status' AS pep_status,
       count(*) AS loans,
       round(sum(l.measure::decimal(38, 6)), -4) / 1e6 AS outstanding_m,
       sum(try_cast(l.item ->> 'missed_payments' AS decimal(18, 0)))::bigint AS missed
FROM landed_gold c JOIN landed_gold l USING (customer_id)
WHERE c.table_name = 'dim_customer' AND l.table_name = 'fact_loans'
  AND (c.item ->> 'risk_rating') = 'High'
GROUP BY ALL
ORDER BY outstanding_m DESC NULLS LAST, customer_id
LIMIT 20
