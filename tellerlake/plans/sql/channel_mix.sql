-- uses: transactions
SELECT *, txn_count / sum(txn_count) OVER () AS count_share,
       total_amount / nullif(sum(total_amount) OVER (), 0) AS amount_share
FROM (
    SELECT transaction_channel AS channel, count(*) AS txn_count,
           sum(transaction_amount) AS total_amount
    FROM transactions GROUP BY ALL
)
