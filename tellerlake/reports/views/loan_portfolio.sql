-- The loan book by type, purpose and status, whether or not the borrower is known.
SELECT loan_type,
       loan_purpose,
       loan_status,
       count(*) AS loan_count,
       sum(loan_amount) AS total_loan_amount,
       sum(outstanding_balance) AS total_outstanding,
       avg(interest_rate) AS avg_interest_rate,
       avg(term_months) AS avg_term_months,
       sum(missed_payments) AS total_missed_payments,
       avg(emi_amount) AS avg_emi_amount,
       sum(origination_fee) AS total_origination_fees
FROM {fact_loans}
GROUP BY ALL
