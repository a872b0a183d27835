-- Unique-key values held by two or more distinct primary keys.
SELECT 'brands' AS table_name, 'unique:name' AS rule, CAST(name AS VARCHAR) AS key FROM brands WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT brand_id) > 1
UNION ALL
SELECT 'categories' AS table_name, 'unique:slug' AS rule, CAST(slug AS VARCHAR) AS key FROM categories WHERE slug IS NOT NULL GROUP BY slug HAVING count(DISTINCT category_id) > 1
UNION ALL
SELECT 'promo_codes' AS table_name, 'unique:code' AS rule, CAST(code AS VARCHAR) AS key FROM promo_codes WHERE code IS NOT NULL GROUP BY code HAVING count(DISTINCT promo_id) > 1
UNION ALL
SELECT 'customers' AS table_name, 'unique:email' AS rule, CAST(email AS VARCHAR) AS key FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT customer_id) > 1
UNION ALL
SELECT 'products' AS table_name, 'unique:sku' AS rule, CAST(sku AS VARCHAR) AS key FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(DISTINCT product_id) > 1
UNION ALL
SELECT 'reviews' AS table_name, 'unique:product_id,customer_id' AS rule, CAST(product_id AS VARCHAR) || ',' || CAST(customer_id AS VARCHAR) AS key FROM reviews WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY product_id, customer_id HAVING count(DISTINCT review_id) > 1
