-- uses: customer_business
SELECT count(is_profile) AS total_customers, count(account_id) AS total_accounts,
       sum(current_balance) AS total_deposit_balance, avg(current_balance) AS avg_account_balance,
       sum(interest_earned_ytd) AS total_interest_earned_ytd,
       count(transaction_id) AS total_transactions,
       sum(transaction_amount) AS total_transaction_volume,
       count(loan_id) AS total_loans, sum(loan_amount) AS total_loan_amount,
       sum(loan_outstanding_balance) AS total_loan_outstanding,
       avg(credit_score) AS avg_credit_score,
       sum(if(fraud_is_flagged, 1, 0))::bigint AS flagged_transactions
FROM customer_business
