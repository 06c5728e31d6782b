-- uses: customers
SELECT customer_segment, customer_tier, count(*) AS customer_count,
       avg(annual_income) AS avg_annual_income, avg(credit_score) AS avg_credit_score,
       avg(churn_risk_score) AS avg_churn_risk, avg(lifetime_value_score) AS avg_lifetime_value,
       avg(total_deposit_balance) AS avg_deposit_balance,
       avg(total_loan_outstanding) AS avg_loan_outstanding,
       avg(estimated_net_worth) AS avg_net_worth
FROM customers
GROUP BY ALL
