-- uses: customers
SELECT risk_rating, customer_segment, kyc_status, pep_status, fatca_status,
       count(*) AS customer_count, avg(credit_score) AS avg_credit_score,
       avg(aml_risk_score) AS avg_aml_risk_score, avg(churn_risk_score) AS avg_churn_risk,
       avg(annual_income) AS avg_annual_income, avg(total_loan_outstanding) AS avg_loan_outstanding
FROM customers
GROUP BY ALL
