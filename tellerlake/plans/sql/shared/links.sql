-- uses: customers
WITH identifiers AS (
    SELECT customer_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS identifier
    FROM customers
    WHERE trim(email, ' ') != ''
    UNION ALL
    SELECT customer_id, kind, regexp_replace(written, '[^0-9]', '', 'g')
    FROM (UNPIVOT customers ON phone_primary, tin INTO NAME kind VALUE written)
    WHERE regexp_matches(written, '[1-9]')
)
SELECT DISTINCT a.customer_id, b.customer_id AS other_id
FROM identifiers a JOIN identifiers b USING (kind, identifier)
WHERE a.customer_id != b.customer_id
