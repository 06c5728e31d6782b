-- uses: wide_customers
-- Equal fact rows are counted instead of repeated; the join is otherwise made in full.
WITH a AS (
    SELECT customer_id, account_id, current_balance, interest_earned_ytd, count(*) AS copies
    FROM wide WHERE account_id IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT customer_id, transaction_id, transaction_amount, fraud_is_flagged, count(*) AS copies
    FROM wide WHERE transaction_id IS NOT NULL GROUP BY ALL
),
l AS (
    SELECT customer_id, loan_id, loan_amount, loan_outstanding_balance, count(*) AS copies
    FROM wide WHERE loan_id IS NOT NULL GROUP BY ALL
)
SELECT count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT account_id) AS total_accounts,
       sum(current_balance * n) AS total_deposit_balance,
       weighted_avg(current_balance, n) AS avg_account_balance,
       sum(interest_earned_ytd * n) AS total_interest_earned_ytd,
       count(DISTINCT transaction_id) AS total_transactions,
       sum(transaction_amount * n) AS total_transaction_volume,
       count(DISTINCT loan_id) AS total_loans,
       sum(loan_amount * n) AS total_loan_amount,
       sum(loan_outstanding_balance * n) AS total_loan_outstanding,
       weighted_avg(credit_score, n) AS avg_credit_score,
       sum(if(fraud_is_flagged, n, 0))::decimal(38, 0) AS flagged_transactions
FROM (
    SELECT *, coalesce(a.copies, 1)::hugeint * coalesce(t.copies, 1) * coalesce(l.copies, 1) AS n
    FROM wide_customers
    LEFT JOIN a USING (customer_id) LEFT JOIN t USING (customer_id) LEFT JOIN l USING (customer_id)
)
