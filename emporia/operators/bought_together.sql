-- The fifteen product pairs sharing the most orders (at least two), all statuses.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
pairs AS (
  SELECT x.product_id AS product_a_id, y.product_id AS product_b_id, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT p.product_a_id, p.product_b_id, pa.name AS product_a, pb.name AS product_b, CAST(p.together AS BIGINT) AS together
FROM pairs p JOIN products pa ON pa.product_id = p.product_a_id
JOIN products pb ON pb.product_id = p.product_b_id
ORDER BY together DESC, product_a_id, product_b_id LIMIT 15
