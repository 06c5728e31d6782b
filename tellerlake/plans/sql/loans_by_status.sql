-- uses: loans
SELECT loan_status AS status, count(*) AS loans,
       round(sum(loan_outstanding_balance::decimal(38, 6)), -7) / 1e9 AS outstanding_b,
       sum(loan_missed_payments)::bigint AS missed_payments,
       coalesce(outstanding_b > 0, false) AS charted
FROM loans
GROUP BY loan_status
ORDER BY outstanding_b DESC NULLS LAST, status NULLS LAST
