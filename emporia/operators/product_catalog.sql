-- Active products in known categories with brand, mean rating and review count.
WITH r AS (SELECT product_id, sum(rating) AS s, count(*) AS n FROM reviews GROUP BY product_id)
SELECT p.product_id, p.name AS product_name, p.sku, p.price, p.stock_qty, c.name AS category, b.name AS brand,
       CAST(CASE WHEN r.n > 0 THEN CAST(sign(r.s) * ((2 * abs(CAST(r.s AS HUGEINT)) * 10 + r.n) // (2 * r.n)) AS DECIMAL(38,0)) * 0.1 ELSE 0 END AS DECIMAL(4,1)) AS avg_rating,
       CAST(coalesce(r.n, 0) AS BIGINT) AS review_count
FROM products p JOIN categories c ON c.category_id = p.category_id
LEFT JOIN brands b ON b.brand_id = p.brand_id
LEFT JOIN r ON r.product_id = p.product_id
WHERE p.is_active ORDER BY p.product_id
