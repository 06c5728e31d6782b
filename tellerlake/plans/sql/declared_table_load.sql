SELECT *, CASE WHEN card_id IS NULL THEN 'card_id'
               WHEN customer_id IS NULL THEN 'customer_id'
               WHEN card_credit_limit IS NULL THEN 'card_credit_limit' END AS reject_reason
FROM (
    SELECT DISTINCT record_id, card_id, customer_id,
           coalesce(card_status, 'Unknown') AS card_status,
           try_cast(card_credit_limit::varchar AS decimal(18, 2)) AS card_credit_limit,
           try_cast(card_current_balance::varchar AS decimal(18, 2)) AS card_current_balance,
           coalesce(card_rewards_points, 0) AS card_rewards_points, card_expiry_date
    FROM card_snapshots
)
