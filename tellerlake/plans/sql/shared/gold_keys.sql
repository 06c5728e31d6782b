SELECT * FROM (VALUES
    ('dim_customer', 'customers', '$.customer_id', '$.credit_score'),
    ('dim_branch', 'customers', '$.primary_branch.branch_id', '$.primary_branch.staff_count'),
    ('dim_product', 'accounts', '$.product_id', NULL),
    ('fact_account_balances', 'accounts', '$.account_id', '$.current_balance'),
    ('fact_transactions', 'transactions', '$.transaction_id', '$.amount'),
    ('fact_loans', 'loans', '$.loan_id', '$.outstanding_balance')
) AS gold(table_name, kind, id_path, measure_path)
