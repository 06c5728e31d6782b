-- uses: customers
SELECT floor(annual_income / 10000)::bigint * 10000 AS bucket, count(*) AS cnt
FROM customers
GROUP BY ALL
ORDER BY bucket NULLS LAST
