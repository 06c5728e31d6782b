SELECT * FROM loan_snapshots
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY index_record_ts DESC, record_id DESC) = 1
