-- uses: wide
SELECT table_name, business_id, count(*) AS fact_rows,
       count(DISTINCT index_record_ts) AS documents, sum(measure) AS total
FROM (
    SELECT index_record_ts,
           unnest(['fact_account_balances', 'fact_transactions', 'fact_loans']) AS table_name,
           unnest([account_id, transaction_id, loan_id]) AS business_id,
           unnest([current_balance, transaction_amount, loan_outstanding_balance]) AS measure
    FROM wide
)
WHERE business_id IS NOT NULL
GROUP BY ALL
