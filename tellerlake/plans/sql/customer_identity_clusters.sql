-- uses: links
WITH RECURSIVE reachable AS (
    SELECT customer_id AS origin, customer_id FROM customers
    UNION
    SELECT origin, other_id FROM reachable JOIN links USING (customer_id)
)
SELECT origin AS customer_id, min(customers.customer_id) AS cluster_id, count(*) AS cluster_size,
       count(DISTINCT source_system) AS source_systems
FROM reachable JOIN customers USING (customer_id)
GROUP BY origin
