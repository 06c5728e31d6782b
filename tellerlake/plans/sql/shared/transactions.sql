SELECT * FROM transaction_snapshots
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY index_record_ts DESC, record_id DESC) = 1
