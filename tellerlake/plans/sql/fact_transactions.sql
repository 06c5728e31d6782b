-- uses: transactions
SELECT transaction_id, customer_id, primary_branch_id AS branch_id,
       transaction_reference AS reference_number, COLUMNS('^transaction_(type|date|timestamp)$'),
       COLUMNS('^transaction_(amount|currency|status|channel)$') AS '\1',
       transaction_description AS description, COLUMNS('^merchant_'),
       transaction_country_code AS country_code, is_international, COLUMNS('^fraud_'),
       authorization_code, processor, settlement_date
FROM transactions
