-- uses: customers
SELECT customer_id, credit_score, risk_rating,
       CASE WHEN credit_score BETWEEN 750 AND 850 AND risk_rating = 'Low' THEN 'Prime'
            WHEN credit_score BETWEEN 300 AND 850 AND risk_rating = 'High' THEN 'Watch'
            WHEN credit_score BETWEEN 650 AND 850 THEN 'Standard'
            WHEN credit_score BETWEEN 300 AND 649 THEN 'Subprime'
            ELSE 'Unrated' END AS label
FROM customers
