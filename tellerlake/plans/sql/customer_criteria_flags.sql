-- uses: tiers
SELECT customer_id, income_tier, credit_tier, kyc_status,
       coalesce(kyc_status = 'Verified' AND income_tier || '/' || credit_tier
                    IN ('High/Excellent', 'High/Good', 'Middle/Excellent'), false) AS meets_criteria
FROM tiers
