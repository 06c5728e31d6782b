-- uses: customers, loans
SELECT customer_id, full_name AS name, count(*) AS loans,
       count(*) FILTER (loan_status IN ('Defaulted', 'Delinquent')) AS at_risk_loans,
       sum(loan_outstanding_balance) AS outstanding, sum(loan_missed_payments)::bigint AS missed
FROM customers JOIN loans USING (customer_id)
WHERE risk_rating = 'High'
GROUP BY ALL
