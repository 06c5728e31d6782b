-- uses: branches, accounts, loans
SELECT region, state, branch_name, branch_type, count(DISTINCT customer_id) AS customer_count,
       count(account_id) AS account_count, sum(current_balance) AS total_deposits,
       avg(current_balance) AS avg_account_balance, sum(interest_earned_ytd) AS total_interest_ytd,
       count(loan_id) AS loan_count, sum(loan_outstanding_balance) AS total_loan_outstanding
FROM branches
LEFT JOIN (
    SELECT * FROM accounts
    UNION ALL BY NAME
    SELECT primary_branch_id, loan_id, loan_outstanding_balance FROM loans
) ON primary_branch_id = branch_id
GROUP BY ALL
