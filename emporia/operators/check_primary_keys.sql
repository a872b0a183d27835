-- Primary keys held by two or more rows, and tables with a null key part.
SELECT 'brands' AS table_name, 'pk_duplicate' AS rule, CAST(brand_id AS VARCHAR) AS key FROM brands WHERE brand_id IS NOT NULL GROUP BY brand_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'brands' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM brands WHERE brand_id IS NULL
UNION ALL
SELECT 'categories' AS table_name, 'pk_duplicate' AS rule, CAST(category_id AS VARCHAR) AS key FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM categories WHERE category_id IS NULL
UNION ALL
SELECT 'promo_codes' AS table_name, 'pk_duplicate' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE promo_id IS NOT NULL GROUP BY promo_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM promo_codes WHERE promo_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'pk_duplicate' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'addresses' AS table_name, 'pk_duplicate' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM addresses WHERE address_id IS NULL
UNION ALL
SELECT 'products' AS table_name, 'pk_duplicate' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM products WHERE product_id IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, 'pk_duplicate' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM shop_orders WHERE order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'pk_duplicate' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM order_items WHERE item_id IS NULL
UNION ALL
SELECT 'reviews' AS table_name, 'pk_duplicate' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM reviews WHERE review_id IS NULL
UNION ALL
SELECT 'wishlists' AS table_name, 'pk_duplicate' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) AS key FROM wishlists WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY customer_id, product_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'pk_null' AS rule, CAST(NULL AS VARCHAR) AS key FROM wishlists WHERE customer_id IS NULL OR product_id IS NULL
