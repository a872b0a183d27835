-- Values longer than their declared limit, in characters.
SELECT DISTINCT 'brands' AS table_name, 'length:name' AS rule, CAST(brand_id AS VARCHAR) AS key FROM brands WHERE length(name) > 100
UNION ALL
SELECT DISTINCT 'brands' AS table_name, 'length:country' AS rule, CAST(brand_id AS VARCHAR) AS key FROM brands WHERE length(country) > 60
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'length:name' AS rule, CAST(category_id AS VARCHAR) AS key FROM categories WHERE length(name) > 100
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'length:slug' AS rule, CAST(category_id AS VARCHAR) AS key FROM categories WHERE length(slug) > 100
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'length:code' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE length(code) > 30
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'length:first_name' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE length(first_name) > 60
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'length:last_name' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE length(last_name) > 60
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'length:email' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE length(email) > 120
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'length:phone' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE length(phone) > 20
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'length:password_hash' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE length(password_hash) > 256
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'length:city' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE length(city) > 100
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'length:street' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE length(street) > 200
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'length:building' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE length(building) > 20
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'length:apartment' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE length(apartment) > 20
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'length:postal_code' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE length(postal_code) > 10
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'length:name' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE length(name) > 200
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'length:sku' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE length(sku) > 50
