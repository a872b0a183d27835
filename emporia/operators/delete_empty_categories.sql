-- Categories that some product uses; parents that were dropped become null.
WITH used AS (SELECT DISTINCT category_id FROM products WHERE category_id IS NOT NULL),
kept AS (SELECT * FROM categories WHERE category_id IN (SELECT category_id FROM used)),
dropped AS (SELECT category_id FROM categories WHERE category_id NOT IN (SELECT category_id FROM used))
SELECT k.category_id, k.name, k.slug,
       CASE WHEN k.parent_id IN (SELECT category_id FROM dropped) THEN NULL ELSE k.parent_id END AS parent_id
FROM kept k ORDER BY k.category_id
