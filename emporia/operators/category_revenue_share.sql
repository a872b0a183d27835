-- Each product's share of its direct category's line revenue over counted orders,
-- rounded half away from zero in integer arithmetic.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
pr AS (
  SELECT i.product_id, CAST(sum(CAST(i.quantity AS DECIMAL(18,0)) * i.unit_price) AS DECIMAL(18,2)) AS revenue
  FROM i JOIN o ON o.order_id = i.order_id
  WHERE o.status NOT IN ('cancelled', 'refunded') AND i.unit_price IS NOT NULL
  GROUP BY i.product_id),
x AS (
  SELECT c.category_id, c.name AS category, p.product_id, p.name AS product, pr.revenue,
         CAST(pr.revenue * 100 AS HUGEINT) AS a,
         CAST(sum(pr.revenue) OVER (PARTITION BY c.category_id) * 100 AS HUGEINT) AS b
  FROM pr JOIN products p ON p.product_id = pr.product_id
  JOIN categories c ON c.category_id = p.category_id)
SELECT category_id, category, product_id, product, revenue,
       CASE WHEN b = 0 THEN NULL ELSE CAST(CAST(sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END AS pct_of_category
FROM x
ORDER BY category, revenue DESC, product_id
