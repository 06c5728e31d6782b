SELECT document_id, (generate_subscripts(items, 1) - 1)::int AS customer_pos, index_record_ts,
       unnest(items) AS holder
FROM (
    SELECT id AS document_id, index_record_ts,
           if(json_valid(json_data), json_data, 'null') -> '$.customers[*]' AS items
    FROM raw_documents
    QUALIFY row_number() OVER (PARTITION BY index_record_ts, _stg_file_name
                               ORDER BY _copy_data_ts DESC NULLS LAST, id DESC) = 1
)
