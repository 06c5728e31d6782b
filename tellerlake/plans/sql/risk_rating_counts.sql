-- uses: customers
SELECT risk_rating, count(*) AS cnt FROM customers
GROUP BY ALL
ORDER BY cnt DESC, risk_rating NULLS LAST
