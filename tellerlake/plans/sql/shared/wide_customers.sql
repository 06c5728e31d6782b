-- uses: wide
SELECT customer_id, full_name, risk_rating, credit_score, aml_risk_score, pep_status
FROM wide
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY index_record_ts DESC, pos DESC) = 1
