-- uses: customers, accounts, transactions, loans
SELECT business.*, customer_segment, risk_rating, primary_branch_region
FROM (
    SELECT customer_id, true AS is_profile, credit_score FROM customers
    UNION ALL BY NAME
    SELECT customer_id, account_id, current_balance, interest_earned_ytd FROM accounts
    UNION ALL BY NAME
    SELECT customer_id, transaction_id, transaction_amount, fraud_is_flagged FROM transactions
    UNION ALL BY NAME
    SELECT customer_id, loan_id, loan_amount, loan_outstanding_balance FROM loans
) AS business
JOIN customers USING (customer_id)
