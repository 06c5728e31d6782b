-- uses: tiers
SELECT credit_tier, count(*) FILTER (risk_rating = 'Low') AS low,
       count(*) FILTER (risk_rating = 'Medium') AS medium,
       count(*) FILTER (risk_rating = 'High') AS high,
       count(*) FILTER (coalesce(risk_rating, '') NOT IN ('Low', 'Medium', 'High')) AS other
FROM tiers
GROUP BY ALL
