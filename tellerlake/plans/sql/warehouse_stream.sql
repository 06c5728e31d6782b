-- uses: landed_gold
SELECT count(*) FILTER (kind = 'customers') AS total_customers,
       count(*) FILTER (kind = 'accounts') AS total_accounts,
       sum(measure) FILTER (kind = 'accounts') AS total_deposit_balance,
       avg(measure) FILTER (kind = 'accounts') AS avg_account_balance,
       sum(try_cast(item ->> 'interest_earned_ytd' AS double)) FILTER (kind = 'accounts')
           AS total_interest_earned_ytd,
       count(*) FILTER (kind = 'transactions') AS total_transactions,
       sum(measure) FILTER (kind = 'transactions') AS total_transaction_volume,
       count(*) FILTER (kind = 'loans') AS total_loans,
       sum(try_cast(item ->> 'loan_amount' AS double)) FILTER (kind = 'loans') AS total_loan_amount,
       sum(measure) FILTER (kind = 'loans') AS total_loan_outstanding,
       avg(round(measure)) FILTER (kind = 'customers') AS avg_credit_score,
       sum(if(try_cast(item ->> '$.fraud_flags.is_flagged' AS boolean), 1, 0))::bigint
           AS flagged_transactions
FROM landed_gold JOIN gold_keys USING (table_name)
WHERE customer_id IS NOT NULL AND table_name NOT IN ('dim_branch', 'dim_product')
