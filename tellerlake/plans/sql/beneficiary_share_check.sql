-- uses: accounts
SELECT accounts.account_id, accounts.customer_id, count(*) AS beneficiaries,
       coalesce(sum(beneficiary_percentage), 0) AS total_share
FROM accounts
JOIN (SELECT DISTINCT * FROM beneficiary_snapshots) ON account_record_id = accounts.record_id
GROUP BY ALL
HAVING abs(total_share - 100) > 0.05
