SELECT date_trunc('month', _copy_data_ts)::date AS load_month, count(*) AS documents,
       count(*) FILTER (delay > 600) AS late_documents,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, epoch(_copy_data_ts - index_record_ts) AS delay FROM raw_documents)
GROUP BY ALL
