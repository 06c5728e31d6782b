-- uses: wide
-- Equal fact rows are counted instead of repeated; the join is otherwise made in full.
WITH b AS (
    SELECT DISTINCT branch_id, branch ->> 'region' AS region, branch ->> 'state' AS state,
           branch ->> 'branch_name' AS branch_name, branch ->> 'branch_type' AS branch_type,
           branch ->> 'city' AS city,
           try_cast(branch ->> 'staff_count' AS decimal(18, 0)) AS staff_count,
           try_cast(branch ->> 'established' AS decimal(18, 0)) AS established_year
    FROM wide WHERE branch_id IS NOT NULL
),
a AS (
    SELECT branch_id, customer_id, account_id, current_balance, interest_earned_ytd,
           count(*) AS copies
    FROM wide WHERE account_id IS NOT NULL GROUP BY ALL
),
l AS (
    SELECT branch_id, loan_id, loan_outstanding_balance, count(*) AS copies
    FROM wide WHERE loan_id IS NOT NULL GROUP BY ALL
)
SELECT region, state, branch_name, branch_type,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT account_id) AS account_count,
       sum(current_balance * n) AS total_deposits,
       weighted_avg(current_balance, n) AS avg_account_balance,
       sum(interest_earned_ytd * n) AS total_interest_ytd,
       count(DISTINCT loan_id) AS loan_count,
       sum(loan_outstanding_balance * n) AS total_loan_outstanding
FROM (
    SELECT *, coalesce(a.copies, 1) * coalesce(l.copies, 1) AS n
    FROM b LEFT JOIN a USING (branch_id) LEFT JOIN l USING (branch_id)
)
GROUP BY region, state, branch_name, branch_type
