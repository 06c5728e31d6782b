-- uses: wide
SELECT date_trunc('month', transaction_date)::date AS txn_month, transaction_type, channel,
       count(DISTINCT transaction_id) AS txn_count,
       sum(transaction_amount) AS total_amount, avg(transaction_amount) AS avg_amount,
       count(*) FILTER (is_international) AS international_count,
       count(*) FILTER (fraud_is_flagged) AS fraud_flagged_count
FROM wide
WHERE transaction_id IS NOT NULL
GROUP BY ALL
