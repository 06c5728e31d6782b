-- The bank's headline figures. Each fact is reduced to one row per customer before the joins,
-- so facts never multiply each other and the busiest customer is a single row.
WITH accounts AS (
    SELECT customer_id,
           count(*) AS accounts,
           count(current_balance) AS accounts_with_balance,
           sum(current_balance) AS balance,
           sum(interest_earned_ytd) AS interest
    FROM {fact_account_balances}
    GROUP BY customer_id
),
transactions AS (
    SELECT customer_id,
           count(*) AS transactions,
           sum(amount) AS volume,
           count_if(fraud_is_flagged) AS flagged
    FROM {fact_transactions}
    GROUP BY customer_id
),
loans AS (
    SELECT customer_id,
           count(*) AS loans,
           sum(loan_amount) AS lent,
           sum(outstanding_balance) AS outstanding
    FROM {fact_loans}
    GROUP BY customer_id
)
SELECT count(*) AS total_customers,
       coalesce(sum(accounts), 0) AS total_accounts,
       sum(balance) AS total_deposit_balance,
       try_divide(sum(balance), sum(accounts_with_balance)) AS avg_account_balance,
       sum(interest) AS total_interest_earned_ytd,
       coalesce(sum(transactions), 0) AS total_transactions,
       sum(volume) AS total_transaction_volume,
       coalesce(sum(loans), 0) AS total_loans,
       sum(lent) AS total_loan_amount,
       sum(outstanding) AS total_loan_outstanding,
       avg(credit_score) AS avg_credit_score,
       sum(coalesce(flagged, 0)) AS flagged_transactions
FROM (SELECT customer_id, credit_score FROM {dim_customer})
LEFT JOIN accounts USING (customer_id)
LEFT JOIN transactions USING (customer_id)
LEFT JOIN loans USING (customer_id)
