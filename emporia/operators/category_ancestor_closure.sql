-- Ancestor and descendant pairs with distance; pairs inside a loop are left out.
WITH RECURSIVE e AS (
  SELECT c.category_id AS child_id, p.category_id AS parent_id
  FROM categories c JOIN categories p ON p.category_id = c.parent_id
),
w(descendant_id, ancestor_id, distance, seen) AS (
  SELECT category_id, category_id, 0, [category_id] FROM categories
  UNION ALL
  SELECT w.descendant_id, e.parent_id, w.distance + 1, list_append(w.seen, e.parent_id)
  FROM w JOIN e ON e.child_id = w.ancestor_id
  WHERE NOT list_contains(w.seen, e.parent_id)
),
loopers AS (
  SELECT DISTINCT w.descendant_id AS category_id FROM w JOIN e ON e.child_id = w.ancestor_id
  WHERE e.parent_id = w.descendant_id
)
SELECT ancestor_id, descendant_id, CAST(distance AS INTEGER) AS distance FROM w
WHERE distance = 0
   OR NOT (descendant_id IN (SELECT category_id FROM loopers) AND ancestor_id IN (SELECT category_id FROM loopers))
ORDER BY ancestor_id, descendant_id
