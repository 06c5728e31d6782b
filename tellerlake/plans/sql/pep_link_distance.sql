-- uses: links
WITH RECURSIVE walks AS (
    SELECT customer_id, 0 AS hops, customer_id AS source FROM customers WHERE pep_status = 'PEP'
    UNION
    SELECT other_id, hops + 1, source FROM walks JOIN links USING (customer_id)
    WHERE hops < (SELECT count(DISTINCT customer_id) FROM links)
)
SELECT customer_id, min(hops) AS hops, arg_min(source, (hops, source)) AS nearest_pep_id
FROM walks
GROUP BY ALL
