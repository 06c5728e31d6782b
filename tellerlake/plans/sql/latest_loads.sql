SELECT id, index_record_ts, record_count, json_version, _stg_file_name, _copy_data_ts
FROM raw_documents
ORDER BY _copy_data_ts DESC NULLS LAST, id DESC
LIMIT 3
