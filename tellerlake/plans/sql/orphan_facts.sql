-- uses: accounts, transactions, loans
SELECT *, if(customer_id IS NULL, 'null_customer', 'unknown_customer') AS reason
FROM (
    SELECT 'fact_account_balances' AS table_name, account_id AS business_id, customer_id
    FROM accounts
    UNION ALL SELECT 'fact_transactions', transaction_id, customer_id FROM transactions
    UNION ALL SELECT 'fact_loans', loan_id, customer_id FROM loans
)
ANTI JOIN customer_snapshots USING (customer_id)
