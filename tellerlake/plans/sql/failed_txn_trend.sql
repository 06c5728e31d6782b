-- uses: transactions
SELECT date_trunc('month', transaction_date)::date AS txn_month, count(*) AS txn_count,
       count(*) FILTER (transaction_status = 'Failed') AS failed_count,
       failed_count / txn_count AS failed_rate
FROM transactions
GROUP BY txn_month
