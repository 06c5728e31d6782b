WITH seen AS (
    SELECT * FROM loan_snapshots WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, index_record_ts ORDER BY record_id DESC) = 1
),
steps AS (
    SELECT *, lag(loan_status) OVER history AS from_status FROM seen
    WINDOW history AS (PARTITION BY loan_id ORDER BY index_record_ts)
    QUALIFY row_number() OVER history > 1
)
SELECT from_status, loan_status AS to_status, count(*) AS transitions,
       count(DISTINCT loan_id) AS loans, sum(loan_outstanding_balance) AS outstanding,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM steps
GROUP BY from_status, loan_status
