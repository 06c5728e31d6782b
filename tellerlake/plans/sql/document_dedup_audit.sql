SELECT id, index_record_ts, _stg_file_name, record_count, first(id) OVER rivals AS kept_id,
       CASE WHEN id = kept_id THEN 'kept'
            WHEN json_data = first(json_data) OVER rivals THEN 'duplicate'
            ELSE 'lost' END AS outcome
FROM raw_documents
WINDOW rivals AS (
    PARTITION BY index_record_ts
    ORDER BY _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST, id DESC)
