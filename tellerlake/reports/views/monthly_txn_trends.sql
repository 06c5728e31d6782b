-- Monthly volume by type and channel. Amounts add up whatever their sign, currency or status.
SELECT trunc(transaction_date, 'month') AS txn_month,
       transaction_type,
       channel,
       count(*) AS txn_count,
       sum(amount) AS total_amount,
       avg(amount) AS avg_amount,
       count_if(is_international) AS international_count,
       count_if(fraud_is_flagged) AS fraud_flagged_count
FROM {fact_transactions}
GROUP BY ALL
