-- uses: transactions
SELECT own.transaction_id, own.customer_id, own.transaction_timestamp, count(*) AS window_count,
       coalesce(sum(abs(other.transaction_amount)), 0) AS window_amount
FROM transactions own
JOIN transactions other
    ON other.customer_id = own.customer_id
   AND other.transaction_timestamp > own.transaction_timestamp - INTERVAL 24 HOUR
   AND other.transaction_timestamp <= own.transaction_timestamp
GROUP BY ALL
HAVING count(*) >= 3
