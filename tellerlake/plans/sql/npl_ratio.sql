-- uses: loans
SELECT ['loan_type', 'branch', 'total'][grouping(loan_type, primary_branch_id)] AS level,
       coalesce(loan_type, primary_branch_id) AS group_value,
       count(*) AS loans, count(*) FILTER (at_risk) AS at_risk_loans,
       coalesce(sum(loan_outstanding_balance), 0) AS total_outstanding,
       coalesce(sum(loan_outstanding_balance) FILTER (at_risk), 0) AS at_risk_outstanding,
       at_risk_outstanding / nullif(total_outstanding, 0) AS npl_ratio
FROM (SELECT *, loan_status IN ('Defaulted', 'Delinquent') AS at_risk FROM loans)
GROUP BY GROUPING SETS ((loan_type), (primary_branch_id), ())
