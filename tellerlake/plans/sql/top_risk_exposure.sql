-- uses: customers, loans
SELECT customer_id, full_name AS name, credit_score,
       round(aml_risk_score::decimal(38, 9), 1)::double AS aml_score, pep_status,
       count(*) AS loans,
       round(sum(loan_outstanding_balance::decimal(38, 6)), -4) / 1e6 AS outstanding_m,
       sum(loan_missed_payments)::bigint AS missed
FROM customers JOIN loans USING (customer_id)
WHERE risk_rating = 'High'
GROUP BY ALL
ORDER BY outstanding_m DESC NULLS LAST, customer_id
LIMIT 20
