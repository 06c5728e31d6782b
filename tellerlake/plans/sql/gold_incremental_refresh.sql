-- uses: snapshot_ids
SELECT table_name, business_id,
       CASE WHEN held IS NULL THEN 'insert' WHEN newest > held THEN 'update' ELSE 'stale' END
           AS action,
       newest.record_id, newest.index_record_ts, held.record_id AS previous_record_id
FROM (
    SELECT gold_name AS table_name, business_id,
           max(struct_pack(index_record_ts, record_id)) AS newest,
           max(struct_pack(index_record_ts, record_id))
               FILTER (_copy_data_ts IS NULL OR _copy_data_ts < '2024-12-25') AS held
    FROM snapshot_ids
    WHERE gold_name IS NOT NULL AND business_id IS NOT NULL
    GROUP BY ALL
    HAVING max(_copy_data_ts) >= '2024-12-25'
)
