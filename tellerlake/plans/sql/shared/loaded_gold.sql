-- uses: loaded_customers, gold_keys
SELECT DISTINCT table_name, item ->> id_path AS business_id
FROM (
    SELECT 'customers' AS kind, holder AS item FROM loaded_customers
    UNION ALL SELECT 'accounts', unnest(holder -> '$.accounts[*]') FROM loaded_customers
    UNION ALL SELECT 'transactions', unnest(holder -> '$.transactions[*]') FROM loaded_customers
    UNION ALL SELECT 'loans', unnest(holder -> '$.loans[*]') FROM loaded_customers
) JOIN gold_keys USING (kind)
WHERE business_id IS NOT NULL
