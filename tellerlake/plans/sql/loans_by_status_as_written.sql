-- uses: wide
SELECT loan_status AS status, count(*) AS loans,
       round(sum(loan_outstanding_balance::decimal(38, 6)), -7) / 1e9 AS outstanding_b,
       sum(loan_missed_payments)::bigint AS missed_payments
FROM wide
WHERE loan_id IS NOT NULL
GROUP BY ALL
ORDER BY outstanding_b DESC NULLS LAST, status NULLS LAST
