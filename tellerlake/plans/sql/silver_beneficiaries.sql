-- uses: loaded_customers
SELECT document_id, customer_pos, (held.pos - 1)::int AS account_pos,
       (named.pos - 1)::int AS beneficiary_pos, index_record_ts,
       holder ->> 'customer_id' AS customer_id,
       held.item ->> 'account_id' AS account_id,
       named.item ->> 'beneficiary_id' AS beneficiary_id,
       named.item ->> 'name' AS beneficiary_name,
       named.item ->> 'relationship' AS beneficiary_relationship,
       try_cast(named.item ->> 'percentage' AS double) AS beneficiary_percentage,
       try_cast(named.item ->> 'added_date' AS date) AS beneficiary_added_date
FROM loaded_customers,
     unnest(holder -> '$.accounts[*]') WITH ORDINALITY AS held(item, pos),
     unnest(held.item -> '$.beneficiaries[*]') WITH ORDINALITY AS named(item, pos)
