-- uses: customers, branches, products, accounts, transactions, loans
SELECT 'dim_customer' AS table_name, customer_id AS business_id, record_id, index_record_ts,
       credit_score::double AS measure
FROM customers
UNION ALL SELECT 'dim_branch', branch_id, record_id, index_record_ts, staff_count FROM branches
UNION ALL SELECT 'dim_product', product_id, record_id, index_record_ts, NULL FROM products
UNION ALL
SELECT 'fact_account_balances', account_id, record_id, index_record_ts, current_balance
FROM accounts
UNION ALL
SELECT 'fact_transactions', transaction_id, record_id, index_record_ts, transaction_amount
FROM transactions
UNION ALL
SELECT 'fact_loans', loan_id, record_id, index_record_ts, loan_outstanding_balance FROM loans
