WITH files AS (
    SELECT DISTINCT file_name, modified_at, strlen(content) AS size_bytes,
           file_name LIKE 'raw-data/json/%' AND file_name LIKE '%.json' AS wanted
    FROM landing_files
)
SELECT files.file_name, modified_at, size_bytes,
       if(wanted, coalesce(arg_max(status, (last_load_time, load_id)), 'Waiting'), 'Ignored')
           AS state,
       count(load_id) AS attempts, max(last_load_time) AS last_load_time
FROM files
LEFT JOIN load_log
    ON wanted AND files.file_name = load_log.file_name AND last_load_time >= modified_at
GROUP BY files.file_name, modified_at, size_bytes, wanted
