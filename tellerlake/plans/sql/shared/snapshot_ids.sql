SELECT 'customer_snapshots' AS table_name, 'dim_customer' AS gold_name, customer_id AS business_id,
       record_id, index_record_ts, _copy_data_ts
FROM customer_snapshots
UNION ALL
SELECT 'account_snapshots', 'fact_account_balances', account_id,
       record_id, index_record_ts, _copy_data_ts
FROM account_snapshots
UNION ALL
SELECT 'transaction_snapshots', 'fact_transactions', transaction_id,
       record_id, index_record_ts, _copy_data_ts
FROM transaction_snapshots
UNION ALL
SELECT 'loan_snapshots', 'fact_loans', loan_id, record_id, index_record_ts, _copy_data_ts
FROM loan_snapshots
UNION ALL
SELECT 'card_snapshots', NULL, card_id, record_id, index_record_ts, _copy_data_ts
FROM card_snapshots
UNION ALL
SELECT 'beneficiary_snapshots', NULL, beneficiary_id, record_id, index_record_ts, _copy_data_ts
FROM beneficiary_snapshots
