-- uses: customers, branches, transactions
SELECT date_trunc('month', transaction_date)::date AS txn_month, transaction_channel AS channel,
       customer_segment, region, count(*) AS txn_count, sum(transaction_amount) AS total_amount
FROM transactions
LEFT JOIN customers USING (customer_id)
LEFT JOIN branches ON branch_id = transactions.primary_branch_id
GROUP BY ALL
