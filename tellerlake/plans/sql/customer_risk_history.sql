WITH states AS (
    SELECT customer_id, index_record_ts,
           arg_max(struct_pack(risk_rating, kyc_status, pep_status), record_id) AS state
    FROM customer_snapshots WHERE customer_id IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY customer_id ORDER BY index_record_ts) AS changed
    FROM states
),
numbered AS (
    SELECT *, sum(changed::int) OVER (PARTITION BY customer_id ORDER BY index_record_ts) AS period
    FROM marked
)
SELECT customer_id, period::int AS version, state.risk_rating, state.kyc_status, state.pep_status,
       min(index_record_ts) AS valid_from,
       lead(min(index_record_ts)) OVER (PARTITION BY customer_id ORDER BY period) AS valid_to,
       count(*) AS extracts
FROM numbered
GROUP BY customer_id, period, state
