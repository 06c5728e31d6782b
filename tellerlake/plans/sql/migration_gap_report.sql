-- uses: loaded_customers, gold_keys, wide
WITH elements AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS pos
    FROM (
        SELECT index_record_ts, document_id, customer_pos,
               unnest(['accounts', 'transactions', 'loans']) AS kind,
               unnest([holder -> '$.accounts[*]', holder -> '$.transactions[*]',
                       holder -> '$.loans[*]']) AS items
        FROM loaded_customers
    )
),
truth AS (
    SELECT table_name, item ->> id_path AS business_id,
           try_cast(item ->> measure_path AS double) AS measure
    FROM elements JOIN gold_keys USING (kind) JOIN raw_documents ON id = document_id
    WHERE table_name LIKE 'fact%' AND business_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY table_name, business_id
        ORDER BY elements.index_record_ts DESC, _stg_file_name DESC NULLS LAST,
                 customer_pos DESC, pos DESC) = 1
),
legacy AS (
    SELECT unnest(['fact_account_balances', 'fact_transactions', 'fact_loans']) AS table_name,
           unnest([account_id, transaction_id, loan_id]) AS legacy_id,
           unnest([current_balance, transaction_amount, loan_outstanding_balance]) AS repeated
    FROM wide
)
SELECT table_name, count(business_id) AS entities,
       count(DISTINCT coalesce(business_id, legacy_id)) - count(DISTINCT legacy_id)
           AS lost_entities,
       count(legacy_id) AS legacy_rows, sum(measure) AS true_total, sum(repeated) AS legacy_total,
       legacy_total / nullif(true_total, 0) AS overstatement
FROM (SELECT * FROM truth UNION ALL BY NAME SELECT * FROM legacy WHERE legacy_id IS NOT NULL)
GROUP BY table_name
