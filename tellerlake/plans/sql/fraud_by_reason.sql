-- uses: transactions
SELECT coalesce(fraud_flag_reason, 'Unspecified') AS reason, count(*) AS flags,
       round(sum(transaction_amount::decimal(38, 6)), -5) / 1e6 AS amount_m
FROM transactions
WHERE fraud_is_flagged
GROUP BY ALL
ORDER BY flags DESC, reason
