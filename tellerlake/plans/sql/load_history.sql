SELECT *, (SELECT count(*) FROM raw_documents WHERE _stg_file_name = file_name) AS bronze_rows
FROM load_log
WHERE last_load_time >= (SELECT max(last_load_time) FROM load_log) - INTERVAL 1 HOUR
ORDER BY last_load_time DESC, load_id DESC
