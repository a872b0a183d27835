-- Rank of each product's line revenue within its direct category, over counted orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
pr AS (
  SELECT i.product_id, CAST(sum(CAST(i.quantity AS DECIMAL(18,0)) * i.unit_price) AS DECIMAL(18,2)) AS revenue
  FROM i JOIN o ON o.order_id = i.order_id
  WHERE o.status NOT IN ('cancelled', 'refunded') AND i.unit_price IS NOT NULL
  GROUP BY i.product_id)
SELECT c.category_id, c.name AS category, p.product_id, p.name AS product, pr.revenue,
       CAST(rank() OVER (PARTITION BY c.category_id ORDER BY pr.revenue DESC) AS INTEGER) AS rank_in_category
FROM pr JOIN products p ON p.product_id = pr.product_id
JOIN categories c ON c.category_id = p.category_id
ORDER BY category, rank_in_category, category_id, product_id
