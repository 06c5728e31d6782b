WITH RECURSIVE files AS (
    SELECT DISTINCT file_name, modified_at, content FROM landing_files
    WHERE file_name LIKE 'raw-data/json/%' AND file_name LIKE '%.json'
),
nodes AS (
    SELECT file_name, modified_at, true AS is_top, content::json AS node
    FROM files WHERE json_valid(content)
    UNION ALL
    SELECT file_name, modified_at, false, unnest(list_concat(node -> '$.*', node -> '$[*]'))
    FROM nodes
),
verdicts AS (
    SELECT file_name, modified_at,
           bool_and(len(json_keys(node)) = list_unique(json_keys(node))) AS well_formed,
           bool_or(is_top AND json_type(node, '$.customers') = 'ARRAY') AS has_customers
    FROM nodes
    GROUP BY ALL
)
SELECT files.*, CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
                     WHEN has_customers IS NOT TRUE THEN 'no_customers' END AS reject_reason
FROM files LEFT JOIN verdicts USING (file_name, modified_at)
