-- uses: customers
SELECT bucket, count(*) AS cnt, bucket || '-' || (bucket + 49) AS label
FROM (SELECT floor(credit_score / 50)::bigint * 50 AS bucket FROM customers)
GROUP BY bucket
ORDER BY bucket NULLS LAST
