-- uses: customers
SELECT attribute, attribute_value, count(*) AS customers,
       count(*) / (SELECT count(*) FROM customers) AS share
FROM (
    SELECT unnest(['customer_segment', 'employment_status', 'kyc_status']) AS attribute,
           unnest([customer_segment, employment_status, kyc_status]) AS attribute_value
    FROM customers
)
GROUP BY attribute, attribute_value
