WITH done AS (
    SELECT DISTINCT record_id, customer_id, transaction_timestamp::date AS on_day,
           lower(transaction_type) AS kind, transaction_amount AS amount, is_international
    FROM monitored_transactions
    WHERE transaction_status = 'Completed' AND transaction_amount > 0
),
days AS (
    SELECT customer_id, on_day, sum(if(kind = 'deposit', amount, 0)) AS came_in,
           sum(if(kind = 'wire', amount, 0)) AS wired
    FROM done GROUP BY ALL
),
events AS (
    SELECT customer_id, on_day, 'structuring' AS pattern, 14 AS span, 3 AS needed,
           amount >= 9000 AND amount < 10000 AS hit, amount
    FROM done WHERE kind = 'deposit'
    UNION ALL
    SELECT customer_id, on_day, 'pass_through', 60, 2, wired BETWEEN 0.8 * came_in AND came_in, wired
    FROM days WHERE came_in >= 10000
    UNION ALL
    SELECT customer_id, on_day, 'foreign_burst', 7, 4, is_international IS TRUE, amount
    FROM done WHERE kind IN ('transfer', 'wire')
),
windows AS (
    SELECT customer_id, pattern, min(on_day) FILTER (hit) AS first_day, last_day,
           count(*) FILTER (hit) AS hits, count(*) AS occasions,
           sum(amount) FILTER (hit) AS amount
    FROM (SELECT DISTINCT customer_id, pattern, on_day AS last_day FROM events WHERE hit)
    JOIN events USING (customer_id, pattern)
    WHERE on_day BETWEEN last_day - span + 1 AND last_day
    GROUP BY customer_id, pattern, last_day, needed
    HAVING hits >= needed AND 2 * hits > occasions
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY customer_id, pattern ORDER BY hits DESC, last_day DESC) = 1
