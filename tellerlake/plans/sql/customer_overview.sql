-- uses: customers, accounts, transactions, loans, cards
SELECT c.customer_id, full_name, customer_segment, risk_rating, a.*, b.*, l.*, k.*, t.*,
       (SELECT transaction_channel FROM transactions
        WHERE customer_id = c.customer_id AND transaction_channel IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, transaction_channel LIMIT 1) AS main_channel
FROM customers c,
LATERAL (SELECT count(*) AS accounts, sum(current_balance) AS deposits
         FROM accounts WHERE customer_id = c.customer_id) a,
LATERAL (SELECT count(DISTINCT beneficiary_id) AS beneficiaries
         FROM accounts JOIN beneficiary_snapshots ON account_record_id = accounts.record_id
         WHERE accounts.customer_id = c.customer_id) b,
LATERAL (SELECT count(*) AS loans, sum(loan_outstanding_balance) AS loan_outstanding,
                count(*) FILTER (loan_status IN ('Defaulted', 'Delinquent')) AS at_risk_loans
         FROM loans WHERE customer_id = c.customer_id) l,
LATERAL (SELECT count(*) AS cards, sum(card_current_balance) AS card_balance
         FROM cards WHERE customer_id = c.customer_id) k,
LATERAL (SELECT count(*) AS transactions, sum(transaction_amount) AS transaction_volume,
                count(*) FILTER (fraud_is_flagged) AS flagged_transactions,
                max(transaction_date) AS last_transaction_date
         FROM transactions WHERE customer_id = c.customer_id) t
