-- Top ten products by counted line revenue of orders created 2024-11-01 to 2024-11-30 (UTC dates).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
a AS (
  SELECT i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_qty,
         CAST(sum(CAST(i.quantity AS DECIMAL(18,0)) * i.unit_price) AS DECIMAL(18,2)) AS revenue
  FROM i JOIN o ON o.order_id = i.order_id
  WHERE o.status NOT IN ('cancelled', 'refunded') AND i.unit_price IS NOT NULL
    AND CAST(timezone('UTC', o.created_at) AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
  GROUP BY i.product_id)
SELECT a.product_id, p.name AS product_name, a.total_qty, a.revenue
FROM a JOIN products p ON p.product_id = a.product_id
ORDER BY revenue DESC, product_id LIMIT 10
