-- uses: landed_gold, loaded_gold
SELECT 'bronze' AS table_name, (SELECT count(*) FROM raw_documents) AS rows_before,
       count(*) AS rows_after, NULL::bigint AS ids_dropped, NULL::bigint AS ids_added
FROM json_files WHERE reject_reason IS NULL
UNION ALL
SELECT table_name, count(old_id), count(new_id),
       count(old_id) FILTER (new_id IS NULL), count(new_id) FILTER (old_id IS NULL)
FROM gold_keys LEFT JOIN (
    SELECT table_name, loaded_gold.business_id AS old_id, landed_gold.business_id AS new_id
    FROM loaded_gold FULL JOIN landed_gold USING (table_name, business_id)
) USING (table_name)
GROUP BY table_name
