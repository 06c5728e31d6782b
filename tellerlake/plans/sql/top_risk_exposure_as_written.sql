-- uses: wide_customers
SELECT customer_id, c.full_name AS name, c.credit_score,
       round(c.aml_risk_score::decimal(38, 9), 1)::double AS aml_score, c.pep_status,
       count(*) AS loans,
       round(sum(loan_outstanding_balance::decimal(38, 6)), -4) / 1e6 AS outstanding_m,
       sum(loan_missed_payments)::bigint AS missed
FROM wide_customers c JOIN wide USING (customer_id)
WHERE c.risk_rating = 'High' AND loan_id IS NOT NULL
GROUP BY ALL
ORDER BY outstanding_m DESC NULLS LAST, customer_id
LIMIT 20
