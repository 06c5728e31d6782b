-- uses: landed_customers
SELECT kind, customer_id, unnest(items) AS item, version, generate_subscripts(items, 1) AS pos
FROM (
    SELECT customer_id, version,
           unnest(['accounts', 'transactions', 'loans', 'cards', 'beneficiaries']) AS kind,
           unnest([item -> '$.accounts[*]', item -> '$.transactions[*]', item -> '$.loans[*]',
                   item -> '$.credit_cards[*]', item -> '$.accounts[*].beneficiaries[*]']) AS items
    FROM landed_customers
)
UNION ALL
SELECT 'customers', customer_id, item, version, 1 FROM landed_customers
