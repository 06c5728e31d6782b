-- uses: snapshot_ids
SELECT table_name, business_id, count(*) AS dup_count, count(DISTINCT record_id) AS versions,
       count(DISTINCT index_record_ts) AS extract_times
FROM snapshot_ids
GROUP BY ALL
HAVING count(*) > 1
