-- uses: loans
SELECT loan_type, count(*) AS loans, count(DISTINCT customer_id) AS borrowers,
       sum(loan_amount) AS total_loan_amount, sum(loan_outstanding_balance) AS total_outstanding
FROM loans
GROUP BY ALL
