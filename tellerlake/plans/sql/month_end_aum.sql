WITH known AS (SELECT * FROM account_snapshots WHERE account_id IS NOT NULL),
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(index_record_ts)), max(index_record_ts), INTERVAL 1 MONTH
    ))) AS month_end
    FROM known
),
states AS (
    SELECT * FROM months JOIN known ON index_record_ts::date <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, account_id ORDER BY index_record_ts DESC, record_id DESC) = 1
)
SELECT month_end, product_type, count(*) AS accounts, sum(current_balance) AS aum
FROM states
GROUP BY ALL
