SELECT * FROM card_snapshots
WHERE card_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY card_id ORDER BY index_record_ts DESC, record_id DESC) = 1
