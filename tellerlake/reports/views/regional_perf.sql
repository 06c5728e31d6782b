-- Deposits and loans per branch. Branch ids that share a name and place count as one, and the
-- customers are those who hold an account. Branches without business come in through the union,
-- since only an inner join lets Spark broadcast the dimension.
WITH branches AS (
    SELECT branch_id, region, state, branch_name, branch_type FROM {dim_branch}
),
business AS (
    SELECT branch_id, customer_id, 1 AS accounts, current_balance, interest_earned_ytd,
           0 AS loans, NULL AS outstanding
    FROM {fact_account_balances}
    UNION ALL
    SELECT branch_id, NULL, 0, NULL, NULL, count(*), sum(outstanding_balance)
    FROM {fact_loans}
    GROUP BY branch_id
    UNION ALL
    SELECT branch_id, NULL, 0, NULL, NULL, 0, NULL
    FROM branches
)
SELECT region,
       state,
       branch_name,
       branch_type,
       count(DISTINCT customer_id) AS customer_count,
       sum(accounts) AS account_count,
       sum(current_balance) AS total_deposits,
       avg(current_balance) AS avg_account_balance,
       sum(interest_earned_ytd) AS total_interest_ytd,
       sum(loans) AS loan_count,
       sum(outstanding) AS total_loan_outstanding
FROM business
JOIN branches USING (branch_id)
GROUP BY ALL
