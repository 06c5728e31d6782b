-- uses: customers
SELECT customer_id, kyc_status, risk_rating,
       CASE WHEN annual_income < 50000 THEN 'Low' WHEN annual_income < 120000 THEN 'Middle'
            WHEN annual_income IS NOT NULL THEN 'High' END AS income_tier,
       CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair'
            WHEN credit_score < 740 THEN 'Good' WHEN credit_score IS NOT NULL THEN 'Excellent'
       END AS credit_tier
FROM customers
