SELECT refresh_id, table_name,
       (row_number() OVER (
           PARTITION BY table_name ORDER BY refresh_start_time DESC NULLS LAST, refresh_id DESC
       ))::int AS recency,
       refresh_state, refresh_action, refresh_start_time, refresh_end_time, rows_changed
FROM refresh_log
QUALIFY recency <= 5
