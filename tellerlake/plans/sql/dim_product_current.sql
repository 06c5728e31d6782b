-- uses: products
SELECT product_id, product_name, product_type, product_category FROM products
