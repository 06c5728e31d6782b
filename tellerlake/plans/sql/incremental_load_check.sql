-- uses: landed_elements, loaded_gold
WITH new_files AS (
    SELECT * FROM json_files
    ANTI JOIN raw_documents ON file_name = _stg_file_name AND modified_at = index_record_ts
    WHERE reject_reason IS NULL
),
ids AS (
    SELECT table_name, business_id, true AS was_there FROM loaded_gold
    UNION ALL
    SELECT table_name, item ->> id_path, false
    FROM landed_elements JOIN gold_keys USING (kind)
    SEMI JOIN new_files ON version[1] = modified_at AND version[2] = file_name
)
SELECT *, rows_after - rows_before AS delta
FROM (
    SELECT 'bronze' AS table_name, count(*) AS rows_before,
           count(*) + (SELECT count(*) FROM new_files) AS rows_after
    FROM raw_documents
    UNION ALL
    SELECT table_name, count(DISTINCT business_id) FILTER (was_there), count(DISTINCT business_id)
    FROM gold_keys LEFT JOIN ids USING (table_name)
    WHERE table_name NOT IN ('dim_branch', 'dim_product')
    GROUP BY table_name
)
