-- uses: wide
SELECT index_record_ts, _stg_file_name, customer_id, account_id, beneficiary_id, transaction_id,
       loan_id, card_id, current_balance, transaction_amount, loan_outstanding_balance
FROM wide
