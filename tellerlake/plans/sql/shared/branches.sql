-- uses: branch_descriptions
SELECT * FROM branch_descriptions
QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY index_record_ts DESC, record_id DESC) = 1
