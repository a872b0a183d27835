-- Rows holding null in a required column, one row per row and column.
SELECT DISTINCT 'brands' AS table_name, 'not_null:brand_id' AS rule, CAST(brand_id AS VARCHAR) AS key FROM brands WHERE brand_id IS NULL
UNION ALL
SELECT DISTINCT 'brands' AS table_name, 'not_null:name' AS rule, CAST(brand_id AS VARCHAR) AS key FROM brands WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'not_null:category_id' AS rule, CAST(category_id AS VARCHAR) AS key FROM categories WHERE category_id IS NULL
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'not_null:name' AS rule, CAST(category_id AS VARCHAR) AS key FROM categories WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'not_null:slug' AS rule, CAST(category_id AS VARCHAR) AS key FROM categories WHERE slug IS NULL
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'not_null:promo_id' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE promo_id IS NULL
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'not_null:code' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE code IS NULL
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'not_null:discount_pct' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE discount_pct IS NULL
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'not_null:valid_from' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE valid_from IS NULL
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'not_null:valid_until' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE valid_until IS NULL
UNION ALL
SELECT DISTINCT 'promo_codes' AS table_name, 'not_null:times_used' AS rule, CAST(promo_id AS VARCHAR) AS key FROM promo_codes WHERE times_used IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:customer_id' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:first_name' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE first_name IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:last_name' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE last_name IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:email' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE email IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:password_hash' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE password_hash IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:registered_at' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE registered_at IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null:is_deleted' AS rule, CAST(customer_id AS VARCHAR) AS key FROM customers WHERE is_deleted IS NULL
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'not_null:address_id' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE address_id IS NULL
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'not_null:customer_id' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'not_null:city' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE city IS NULL
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'not_null:street' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE street IS NULL
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'not_null:building' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE building IS NULL
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'not_null:postal_code' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE postal_code IS NULL
UNION ALL
SELECT DISTINCT 'addresses' AS table_name, 'not_null:is_default' AS rule, CAST(address_id AS VARCHAR) AS key FROM addresses WHERE is_default IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:product_id' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:name' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:sku' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE sku IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:price' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE price IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:stock_qty' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE stock_qty IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:category_id' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE category_id IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:created_at' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE created_at IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null:is_active' AS rule, CAST(product_id AS VARCHAR) AS key FROM products WHERE is_active IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:order_id' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders WHERE order_id IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:customer_id' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:status' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders WHERE status IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:total_amount' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders WHERE total_amount IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null:created_at' AS rule, CAST(order_id AS VARCHAR) AS key FROM shop_orders WHERE created_at IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null:item_id' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items WHERE item_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null:order_id' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items WHERE order_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null:product_id' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null:quantity' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items WHERE quantity IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null:unit_price' AS rule, CAST(item_id AS VARCHAR) AS key FROM order_items WHERE unit_price IS NULL
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'not_null:review_id' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews WHERE review_id IS NULL
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'not_null:product_id' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'not_null:customer_id' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'not_null:rating' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews WHERE rating IS NULL
UNION ALL
SELECT DISTINCT 'reviews' AS table_name, 'not_null:created_at' AS rule, CAST(review_id AS VARCHAR) AS key FROM reviews WHERE created_at IS NULL
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'not_null:customer_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) AS key FROM wishlists WHERE customer_id IS NULL
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'not_null:product_id' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) AS key FROM wishlists WHERE product_id IS NULL
UNION ALL
SELECT DISTINCT 'wishlists' AS table_name, 'not_null:added_at' AS rule, CAST(customer_id AS VARCHAR) || ',' || CAST(product_id AS VARCHAR) AS key FROM wishlists WHERE added_at IS NULL
