SELECT DISTINCT product_id, product_name, product_type, product_category
FROM account_snapshots
WHERE product_id IS NOT NULL
