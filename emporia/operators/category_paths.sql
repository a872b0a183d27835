-- For each category id used by products, its own and its ancestors' names in id order.
WITH RECURSIVE ids AS (SELECT DISTINCT category_id FROM products),
up(start_id, node_id, seen, looped) AS (
  SELECT i.category_id, c.category_id, [c.category_id], false
  FROM ids i JOIN categories c ON c.category_id = i.category_id
  UNION ALL
  SELECT u.start_id, p.category_id, list_append(u.seen, p.category_id), list_contains(u.seen, p.category_id)
  FROM up u JOIN categories c ON c.category_id = u.node_id
  JOIN categories p ON p.category_id = c.parent_id
  WHERE NOT u.looped
),
lp AS (SELECT start_id, bool_or(looped) AS looped FROM up GROUP BY start_id),
pa AS (SELECT u.start_id, string_agg(c.name, ' → ' ORDER BY u.node_id) AS path
       FROM up u JOIN categories c ON c.category_id = u.node_id WHERE NOT u.looped GROUP BY u.start_id)
SELECT i.category_id, CASE WHEN lp.looped THEN NULL ELSE pa.path END AS path
FROM ids i LEFT JOIN lp ON lp.start_id = i.category_id LEFT JOIN pa ON pa.start_id = i.category_id
ORDER BY i.category_id
