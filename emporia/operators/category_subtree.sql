-- The 'electronics' category and its descendants, indented, with direct product counts.
WITH RECURSIVE sub(category_id, depth) AS (
  SELECT category_id, 0 FROM categories WHERE slug = 'electronics'
  UNION ALL
  SELECT c.category_id, s.depth + 1 FROM categories c JOIN sub s ON c.parent_id = s.category_id
),
n AS (SELECT category_id, count(*) AS k FROM products GROUP BY category_id)
SELECT s.category_id, repeat(' ', 4 * s.depth) || c.name AS tree, CAST(coalesce(n.k, 0) AS BIGINT) AS products_count
FROM sub s JOIN categories c ON c.category_id = s.category_id
LEFT JOIN n ON n.category_id = s.category_id
ORDER BY s.category_id
