-- uses: loaded_customers
SELECT document_id, customer_pos, (pos - 1)::int AS account_pos, index_record_ts,
       holder ->> 'customer_id' AS customer_id,
       holder ->> '$.primary_branch.branch_id' AS primary_branch_id,
       item ->> 'account_id' AS account_id,
       item ->> 'product_id' AS product_id,
       item ->> 'product_name' AS product_name,
       item ->> 'product_type' AS product_type,
       item ->> 'product_category' AS product_category,
       item ->> 'account_status' AS account_status,
       try_cast(item ->> 'opened_date' AS date) AS account_opened_date,
       item ->> 'currency' AS account_currency,
       try_cast(item ->> 'current_balance' AS double) AS current_balance,
       try_cast(item ->> 'available_balance' AS double) AS available_balance,
       try_cast(item ->> 'interest_earned_ytd' AS double) AS interest_earned_ytd,
       try_cast(item ->> 'overdraft_protection' AS boolean) AS overdraft_protection,
       try_cast(item ->> 'monthly_fee_waived' AS boolean) AS monthly_fee_waived,
       try_cast(item ->> 'last_activity_date' AS date) AS last_activity_date
FROM loaded_customers, unnest(holder -> '$.accounts[*]') WITH ORDINALITY AS listed(item, pos)
