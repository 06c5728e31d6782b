-- uses: branch_descriptions
SELECT DISTINCT * EXCLUDE (index_record_ts, record_id) FROM branch_descriptions
