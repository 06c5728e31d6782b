SELECT * FROM customer_snapshots
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY index_record_ts DESC, record_id DESC) = 1
