SELECT * FROM account_snapshots
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY index_record_ts DESC, record_id DESC) = 1
