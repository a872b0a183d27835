-- Counted line revenue per category reached from a root, direct and with descendants.
WITH RECURSIVE t(category_id, depth) AS (
  SELECT category_id, 1 FROM categories WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, t.depth + 1 FROM categories c JOIN t ON c.parent_id = t.category_id
),
cl(ancestor_id, category_id) AS (
  SELECT category_id, category_id FROM t
  UNION ALL
  SELECT cl.ancestor_id, c.category_id FROM categories c JOIN cl ON c.parent_id = cl.category_id
),
o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
pr AS (
  SELECT p.product_id, p.category_id, sum(CAST(i.quantity AS DECIMAL(18,0)) * i.unit_price) AS revenue
  FROM i JOIN o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id
  WHERE o.status NOT IN ('cancelled', 'refunded') AND i.unit_price IS NOT NULL
  GROUP BY 1, 2),
d AS (SELECT category_id, sum(revenue) AS rev FROM pr GROUP BY 1),
s AS (SELECT cl.ancestor_id, sum(pr.revenue) AS rev, count(DISTINCT pr.product_id) AS n
      FROM cl JOIN pr ON pr.category_id = cl.category_id GROUP BY 1)
SELECT t.category_id, CAST(t.depth AS INTEGER) AS depth,
       CAST(coalesce(d.rev, 0) AS DECIMAL(18,2)) AS direct_revenue,
       CAST(coalesce(s.rev, 0) AS DECIMAL(18,2)) AS subtree_revenue,
       CAST(coalesce(s.n, 0) AS BIGINT) AS subtree_products
FROM t LEFT JOIN d ON d.category_id = t.category_id LEFT JOIN s ON s.ancestor_id = t.category_id
ORDER BY t.category_id
