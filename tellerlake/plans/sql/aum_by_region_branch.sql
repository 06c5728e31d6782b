-- uses: accounts, branches
SELECT ['branch', 'region', NULL, 'total'][grouping(region, primary_branch_id) + 1] AS level,
       region, primary_branch_id AS branch_id, branch_name,
       count(*) AS accounts, sum(current_balance) AS aum,
       aum / nullif((SELECT sum(current_balance) FROM accounts), 0) AS share
FROM accounts LEFT JOIN branches ON branches.branch_id = primary_branch_id
GROUP BY GROUPING SETS ((region, primary_branch_id, branch_name), (region), ())
