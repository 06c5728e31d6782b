SELECT id, try_cast(document ->> 'extract_date' AS date) AS extract_date,
       document ->> 'schema_version' AS schema_version,
       try_cast(document ->> 'record_count' AS decimal(18, 0))::bigint AS claimed_count,
       if(json_type(document, '$.customers') = 'ARRAY',
          json_array_length(document, '$.customers')::bigint, NULL) AS found_count,
       coalesce(extract_date IS NOT NULL AND schema_version IS NOT NULL
                AND claimed_count = found_count, false) AS passed
FROM (SELECT id, if(json_valid(json_data), json_data, 'null') AS document FROM raw_documents)
