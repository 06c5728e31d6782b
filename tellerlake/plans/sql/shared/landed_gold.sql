-- uses: landed_elements, gold_keys
SELECT table_name, item ->> id_path AS business_id, customer_id, item,
       try_cast(item ->> measure_path AS double) AS measure
FROM landed_elements JOIN gold_keys USING (kind)
WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, business_id ORDER BY version DESC, pos DESC) = 1
