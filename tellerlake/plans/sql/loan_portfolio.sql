-- uses: loans
SELECT loan_type, loan_purpose, loan_status, count(*) AS loan_count,
       sum(loan_amount) AS total_loan_amount, sum(loan_outstanding_balance) AS total_outstanding,
       avg(loan_interest_rate) AS avg_interest_rate, avg(loan_term_months) AS avg_term_months,
       sum(loan_missed_payments)::bigint AS total_missed_payments,
       avg(loan_emi_amount) AS avg_emi_amount, sum(loan_origination_fee) AS total_origination_fees
FROM loans
GROUP BY ALL
