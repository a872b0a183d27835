-- Rows breaking a declared value range; a rule over null operands passes.
SELECT DISTINCT 'promo_codes' AS table_name, 'range:discount_pct' AS rule, CAST(promo_id AS VARCHAR) AS key
FROM promo_codes WHERE NOT coalesce(discount_pct > 0 AND discount_pct <= 100, true)
UNION ALL
SELECT DISTINCT 'promo_codes', 'range:valid_until', CAST(promo_id AS VARCHAR)
FROM promo_codes WHERE NOT coalesce(valid_until >= valid_from, true)
UNION ALL
SELECT DISTINCT 'products', 'range:price', CAST(product_id AS VARCHAR) FROM products WHERE NOT coalesce(price > 0, true)
UNION ALL
SELECT DISTINCT 'products', 'range:stock_qty', CAST(product_id AS VARCHAR) FROM products WHERE NOT coalesce(stock_qty >= 0, true)
UNION ALL
SELECT DISTINCT 'order_items', 'range:quantity', CAST(item_id AS VARCHAR) FROM order_items WHERE NOT coalesce(quantity > 0, true)
UNION ALL
SELECT DISTINCT 'reviews', 'range:rating', CAST(review_id AS VARCHAR) FROM reviews WHERE NOT coalesce(rating BETWEEN 1 AND 5, true)
