-- uses: snapshot_ids, transactions, branches, products
WITH keyed AS (
    SELECT table_name, gold_name, business_id, count(record_id) AS copies
    FROM (VALUES ('customer_snapshots', 'dim_customer'), ('loan_snapshots', 'fact_loans'),
                 ('account_snapshots', 'fact_account_balances'),
                 ('transaction_snapshots', 'fact_transactions')) AS checked(table_name, gold_name)
    LEFT JOIN snapshot_ids USING (table_name, gold_name)
    GROUP BY ALL
)
SELECT check_name, table_name, observed::bigint AS observed,
       if(check_name = 'row_count', observed > 0, observed = 0) AS passed
FROM (
    SELECT 'row_count' AS check_name, 'raw_documents' AS table_name, count(*) AS observed
    FROM raw_documents
    UNION ALL SELECT 'row_count', table_name, sum(copies) FROM keyed GROUP BY ALL
    UNION ALL SELECT 'row_count', gold_name, count(business_id) FROM keyed GROUP BY ALL
    UNION ALL SELECT 'row_count', 'dim_branch', count(*) FROM branches
    UNION ALL SELECT 'row_count', 'dim_product', count(*) FROM products
    UNION ALL
    SELECT 'null_keys', table_name, sum(if(business_id IS NULL, copies, 0)) FROM keyed GROUP BY ALL
    UNION ALL
    SELECT 'duplicate_keys', table_name, count(business_id) FILTER (copies > 1)
    FROM keyed GROUP BY ALL
    UNION ALL
    SELECT 'orphans', 'fact_transactions', count(*)
    FROM transactions ANTI JOIN customer_snapshots USING (customer_id)
)
