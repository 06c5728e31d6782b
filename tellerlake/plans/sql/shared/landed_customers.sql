-- uses: json_files
SELECT item, item ->> 'customer_id' AS customer_id, (modified_at, file_name, pos) AS version
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM (SELECT modified_at, file_name, content -> '$.customers[*]' AS items
          FROM json_files WHERE reject_reason IS NULL)
)
