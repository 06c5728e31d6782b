WITH kept AS (
    SELECT index_record_ts, _stg_file_name,
           if(json_valid(json_data), json_data, 'null') -> '$.customers[*]' AS items
    FROM raw_documents
    QUALIFY row_number() OVER (
        PARTITION BY index_record_ts
        ORDER BY _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST, id DESC) = 1
),
-- Unnesting a list beside [1] pads an empty list to one null element.
by_customer AS (
    SELECT * EXCLUDE (items), unnest(items) AS c, generate_subscripts(items, 1) AS pos,
           unnest([1]) AS pad
    FROM kept
),
by_account AS (
    SELECT * REPLACE (unnest([1]) AS pad), unnest(c -> '$.accounts[*]') AS a FROM by_customer
),
by_beneficiary AS (
    SELECT * REPLACE (unnest([1]) AS pad), unnest(a -> '$.beneficiaries[*]') AS b FROM by_account
),
by_loan AS (
    SELECT * REPLACE (unnest([1]) AS pad), unnest(c -> '$.loans[*]') AS l FROM by_beneficiary
),
by_card AS (
    SELECT * REPLACE (unnest([1]) AS pad), unnest(c -> '$.credit_cards[*]') AS card,
           c ->> 'customer_id' AS customer_id, c -> 'primary_branch' AS branch,
           c ->> 'full_name' AS full_name, c ->> 'risk_rating' AS risk_rating,
           c ->> 'credit_score' AS score, c -> 'compliance' AS compliance
    FROM by_loan
),
by_transaction AS (
    SELECT * EXCLUDE (c) REPLACE (unnest([1]) AS pad), unnest(c -> '$.transactions[*]') AS t
    FROM by_card
)
SELECT index_record_ts, _stg_file_name, pos, customer_id, full_name, risk_rating,
       try_cast(score AS decimal(18, 0))::bigint AS credit_score,
       try_cast(compliance ->> 'aml_risk_score' AS double) AS aml_risk_score,
       compliance ->> 'pep_status' AS pep_status,
       branch, branch ->> 'branch_id' AS branch_id,
       a ->> 'account_id' AS account_id,
       try_cast(a ->> 'current_balance' AS double) AS current_balance,
       try_cast(a ->> 'interest_earned_ytd' AS double) AS interest_earned_ytd,
       b ->> 'beneficiary_id' AS beneficiary_id,
       card ->> 'card_id' AS card_id,
       t ->> 'transaction_id' AS transaction_id,
       t ->> 'transaction_type' AS transaction_type,
       t ->> 'channel' AS channel,
       try_cast(t ->> 'transaction_date' AS date) AS transaction_date,
       try_cast(t ->> 'amount' AS double) AS transaction_amount,
       try_cast(t ->> 'is_international' AS boolean) AS is_international,
       try_cast(t ->> '$.fraud_flags.is_flagged' AS boolean) AS fraud_is_flagged,
       t ->> '$.fraud_flags.flag_reason' AS fraud_flag_reason,
       l ->> 'loan_id' AS loan_id,
       l ->> 'loan_type' AS loan_type,
       l ->> 'loan_purpose' AS loan_purpose,
       l ->> 'loan_status' AS loan_status,
       try_cast(l ->> 'loan_amount' AS double) AS loan_amount,
       try_cast(l ->> 'outstanding_balance' AS double) AS loan_outstanding_balance,
       try_cast(l ->> 'interest_rate' AS double) AS loan_interest_rate,
       try_cast(l ->> 'term_months' AS decimal(18, 0))::bigint AS loan_term_months,
       try_cast(l ->> 'emi_amount' AS double) AS loan_emi_amount,
       try_cast(l ->> 'missed_payments' AS decimal(18, 0))::bigint AS loan_missed_payments,
       try_cast(l ->> 'origination_fee' AS double) AS loan_origination_fee
FROM by_transaction
