-- Non-null references to a missing parent key.
SELECT DISTINCT 'categories' AS table_name, 'fk:parent_id' AS rule, CAST(category_id AS VARCHAR) AS key FROM categories x WHERE x.parent_id IS NOT NULL AND x.parent_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'fk:customer_id' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'fk:category_id' AS rule, CAST(product_id AS VARCHAR) AS key FROM products x WHERE x.category_id IS NOT NULL AND x.category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'fk:brand_id' AS rule, CAST(product_id AS VARCHAR) AS key FROM products x WHERE x.brand_id IS NOT NULL AND x.brand_id NOT IN (SELECT brand_id FROM brands WHERE brand_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'fk:customer_id' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'fk:address_id' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders x WHERE x.address_id IS NOT NULL AND x.address_id NOT IN (SELECT address_id FROM addresses WHERE address_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'fk:promo_id' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders x WHERE x.promo_id IS NOT NULL AND x.promo_id NOT IN (SELECT promo_id FROM promo_codes WHERE promo_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'fk:order_id' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items x WHERE x.order_id IS NOT NULL AND x.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'fk:product_id' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'fk:product_id' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'fk:customer_id' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'fk:product_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) AS key FROM wishlists x WHERE x.product_id IS NOT NULL AND x.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'fk:customer_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) AS key FROM wishlists x WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
