-- uses: branches
SELECT * EXCLUDE (index_record_ts, record_id) FROM branches
