-- uses: accounts
SELECT account_id, customer_id, primary_branch_id AS branch_id, COLUMNS('^product_'),
       account_status, account_opened_date AS opened_date, account_currency AS currency,
       current_balance, available_balance, interest_earned_ytd, overdraft_protection,
       monthly_fee_waived, last_activity_date
FROM accounts
