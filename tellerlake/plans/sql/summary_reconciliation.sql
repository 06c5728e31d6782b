-- uses: customers
WITH stated AS (
    SELECT customer_id, record_id AS customer_record_id,
           unnest(['accounts', 'loans', 'cards']) AS product_line,
           unnest([total_accounts, total_loans, total_credit_cards]) AS stated_count,
           unnest([total_deposit_balance, total_loan_outstanding, total_credit_card_balance])
               AS stated_balance
    FROM customers
),
details AS (
    SELECT 'accounts' AS product_line, record_id, customer_record_id, current_balance AS balance
    FROM account_snapshots
    UNION
    SELECT 'loans', record_id, customer_record_id, loan_outstanding_balance FROM loan_snapshots
    UNION
    SELECT 'cards', record_id, customer_record_id, card_current_balance FROM card_snapshots
)
SELECT customer_id, product_line, stated_count, count(record_id) AS found_count,
       stated_balance, coalesce(sum(balance), 0) AS found_balance
FROM stated LEFT JOIN details USING (customer_record_id, product_line)
GROUP BY ALL
HAVING stated_count != found_count OR abs(stated_balance - found_balance) > 0.005
