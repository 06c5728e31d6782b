SELECT primary_branch_id AS branch_id, primary_branch_name AS branch_name,
       primary_branch_type AS branch_type, primary_branch_city AS city,
       primary_branch_state AS state, primary_branch_region AS region,
       primary_branch_staff_count AS staff_count,
       primary_branch_established_year AS established_year, index_record_ts, record_id
FROM customer_snapshots
WHERE primary_branch_id IS NOT NULL
