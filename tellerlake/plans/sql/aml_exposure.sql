-- uses: customer_business
SELECT CASE WHEN aml_risk_score IS NULL OR aml_risk_score NOT BETWEEN 0 AND 100 THEN 'Unknown'
            WHEN aml_risk_score < 25 THEN '0-25' WHEN aml_risk_score < 50 THEN '25-50'
            WHEN aml_risk_score < 75 THEN '50-75' ELSE '75-100' END AS aml_band,
       count(is_profile) AS customers, count(account_id) AS accounts,
       sum(current_balance) AS total_deposits, count(loan_id) AS loans,
       sum(loan_outstanding_balance) AS total_loan_outstanding
FROM customer_business JOIN customers USING (customer_id)
GROUP BY ALL
