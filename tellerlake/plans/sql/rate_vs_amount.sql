-- uses: loans
SELECT floor(loan_interest_rate)::bigint AS rate_bucket,
       floor(loan_amount / 25000)::bigint * 25000 AS amount_bucket, count(*) AS loans
FROM loans
WHERE loan_interest_rate IS NOT NULL AND loan_amount IS NOT NULL
GROUP BY ALL
